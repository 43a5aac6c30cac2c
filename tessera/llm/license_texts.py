"""Wordings of common licences by SPDX identifier, to compare documents with.

Short licences are here in full. Long ones are recognised by their opening and by the
header that their authors recommend for source files. Braces mark the words that tell
a licence from its relatives.
"""

from __future__ import annotations


def _gnu(name: str, version: str, date: str, program: str = "program") -> tuple[str, ...]:
    """Notice, opening and header of a licence of the GNU family; headers often consist of their first sentence."""
    terms = (f"This {program} is free software: you can redistribute it and/or modify it under the terms of the "
             f"{{{name}}} as published by the Free Software Foundation, either version {{{version}}} of the License, or "
             "(at your option) any later version.")
    return (
        f"This work is licensed under the {{{name}}}, version {{{version}}}",
        f"{{{name} Version {version}}}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
        "and distribute verbatim copies of this license document, but changing it is not allowed.",
        f"This {program} is free software; you can redistribute it and/or modify it under the terms of the "
        f"{{{name} version {version}}} as published by the Free Software Foundation.",
        terms,
        f"{terms} This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{name} for more details. You should have received a copy of the {name} along with this {program}. If not, see "
        "<https://www.gnu.org/licenses/>.",
    )


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT_CONDITION = """subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or {substantial} portions of the Software."""

BSD_GRANT = """{Redistribution} and use in source and {binary} forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote
products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any {purpose} with or without {fee} is hereby
granted"""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

NOTICES: dict[str, tuple[str, ...]] = {
    "0BSD": (f"{ISC_GRANT}. {ISC_WARRANTY}",),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0}",
        "{Apache} License Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
        """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License."""),
    "BSD-2-Clause": ("Use of this source code is governed by a {BSD 2-Clause license}", f"{BSD_GRANT} {BSD_WARRANTY}"),
    "BSD-3-Clause": ("Use of this source code is governed by a {BSD}-style {license}",
                     "Use of this source code is governed by a {BSD 3-Clause license}",
                     f"{BSD_GRANT} 3. {BSD_NAMES} {BSD_WARRANTY}"),
    "CC-BY-4.0": ("Licensed under {CC BY 4.0}",
                  "This work is licensed under a {Creative Commons Attribution 4.0} International License"),
    "CC-BY-NC-4.0": ("Licensed under {CC BY-NC 4.0}",
                     "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License"),
    "CC-BY-SA-4.0": ("Licensed under {CC BY-SA 4.0}",
                     "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License"),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "ISC": (f"{ISC_GRANT}, provided that the above copyright notice and this permission notice {{appear}} in all copies. "
            f"{ISC_WARRANTY}",),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007", "library"),
    "MIT": ("Released under the {MIT License}", f"{MIT_GRANT}, {MIT_CONDITION} {MIT_WARRANTY}"),
    "MIT-0": (f"{MIT_GRANT}. {MIT_WARRANTY}",),
    "MPL-2.0": (
        "Subject to the terms of the {Mozilla Public License}, version {2.0}",
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. Contributor means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software.",
        """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
}

# Names that stand for a licence on their own.
SHORT_FORMS: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": ("AGPLv3", "GNU AGPL v3", "GNU AGPL version 3"),
    "Apache-2.0": ("Apache License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "GPL-2.0": ("GPLv2", "GNU GPL v2", "GNU GPL version 2"),
    "GPL-3.0": ("GPLv3", "GNU GPL v3", "GNU GPL version 3"),
    "LGPL-2.1": ("LGPLv2.1", "GNU LGPL v2.1", "GNU LGPL version 2.1"),
    "LGPL-3.0": ("LGPLv3", "GNU LGPL v3", "GNU LGPL version 3"),
}
# Every word of a short form and of an identifier tag must be there.
NOTICES = {name: (*texts, f"{{SPDX-License-Identifier: {name}}}", *(f"{{{form}}}" for form in SHORT_FORMS.get(name, ())))
           for name, texts in NOTICES.items()}
