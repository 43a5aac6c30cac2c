"""Join operators: keyed joins, the any-key join, lookups and existence splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of each lookup key in the any-key join, over which a hot key's rows spread.
SALTS = 8
NULL_SPREAD = 1_024


def equi_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
              how: str = "inner", null_safe: bool = False,
              suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Multi-key join. Clashing non-key column names get ``suffixes``.

    ``null_safe`` makes NULL keys match each other. ``how='cross'`` ignores keys.
    """
    clash = (set(left.columns) & set(right.columns)) - (
        {a for a, b in zip(left_on, right_on) if a == b} if how != "cross" else set()
    )
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    lren = {c: c + suffixes[0] if c in clash else c for c in left.columns}
    rren = {c: c + suffixes[1] if c in clash else c for c in right.columns}
    l2, r2 = left.select(*lsel).alias("_l"), right.select(*rsel).alias("_r")
    if how == "cross":
        return l2.crossJoin(r2)
    shared = [a for a, b in zip(left_on, right_on) if a == b]
    conds = []
    for a, b in zip(left_on, right_on):
        lc, rc = F.col(f"_l.{lren[a]}"), F.col(f"_r.{rren[b]}")
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = l2.join(r2, cond, how)
    if not shared:
        return joined
    # Keep one copy of a key named the same on both sides, as a keyed join does.
    out = []
    for c in left.columns:
        if c in shared:
            out.append(F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c)
                       if how in ("right", "outer", "full", "full_outer", "right_outer")
                       else F.col(f"_l.{c}"))
        else:
            out.append(F.col(f"_l.{lren[c]}"))
    out += [F.col(f"_r.{rren[c]}") for c in right.columns if c not in shared]
    return joined.select(*out)


def outer_key_join(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full outer join on one key; NULL keys match nothing, repeated keys pair many-to-many."""
    return a.join(b, a[key] == b[key], "full_outer")


def any_key_join(left: DataFrame, right: DataFrame, probes: Sequence[tuple[Column, Sequence[str], str]],
                 right_prefix: str = "j_", kind_col: str = "match_kind", none_kind: str = "none",
                 guard: Column | None = None, explode: bool = True) -> DataFrame:
    """Left join where a right row pairs when ANY probe finds it; unmatched left rows stay once.

    ``probes`` lists ``(left expression, right key columns, kind)``: a left
    row pairs with a right row when the left expression equals any of the
    right key columns. NULL and empty keys never match. A right row found by
    several probes pairs once, and ``kind_col`` names the first probe that
    found it (``none_kind`` when unpaired). ``guard``, when given, must hold
    for a left row to pair at all.

    Written as an OR, this join would compare every left row with every right
    row. Instead each probe becomes a lookup from key to the set of right
    rows (``right`` must be distinct, so a row is its own identity), the left
    side joins each lookup on equality, and the found sets are merged and
    exploded. Spark broadcasts the lookups or shuffles, by their size. For the
    shuffle every lookup key is stored under SALTS salts and each left row takes
    one by its own hash, so that rows of one hot key spread over several tasks.
    Left rows without any key can't pair, so they pass by the joins and are not moved.
    """
    rcols = right.columns
    row = F.struct(*[F.col(c) for c in rcols])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(SALTS)).cast("int")
    values = [probe if guard is None else F.when(guard, probe) for probe, _keys, _kind in probes]
    has_key = F.concat_ws("", *values) != ""
    keyless = left.where(~has_key)

    out = left.where(has_key).withColumn("_salt", salt)
    set_cols = []
    for i, (_probe, keys, _kind) in enumerate(probes):
        key_col, set_col = f"_k{i}", f"_s{i}"
        pairs = None
        for k in keys:
            p = right.select(F.col(k).alias(key_col), row.alias("_row"))
            pairs = p if pairs is None else pairs.unionByName(p)
        lookup = (pairs.where(F.col(key_col).isNotNull() & (F.col(key_col) != ""))
                  .groupBy(key_col).agg(F.collect_set("_row").alias(set_col))
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
        out = out.withColumn(key_col, values[i]).join(lookup, [key_col, "_salt"], "left").drop(key_col)
        set_cols.append(set_col)

    empty = F.array().cast(f"array<{right.select(row.alias('r')).schema['r'].dataType.simpleString()}>")
    found = F.coalesce(F.col(set_cols[0]), empty)
    for s in set_cols[1:]:
        found = F.array_union(found, F.coalesce(F.col(s), empty))
    out = out.withColumn("_found", F.when(F.size(found) > 0, found))
    if not explode:
        return out.select(*left.columns, F.col("_found").alias("matches")).unionByName(keyless, allowMissingColumns=True)
    out = out.withColumn("_j", F.explode_outer("_found"))
    kind = F.lit(none_kind)
    for s, (_p, _k, k) in reversed(list(zip(set_cols, probes))):
        kind = F.when(F.coalesce(F.array_contains(F.col(s), F.col("_j")), F.lit(False)), F.lit(k)).otherwise(kind)
    return out.select(
        *left.columns,
        *[F.col("_j")[c].alias(right_prefix + c) for c in rcols],
        kind.alias(kind_col),
    ).unionByName(keyless.withColumn(kind_col, F.lit(none_kind)), allowMissingColumns=True)


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a fact table to a keyed dimension; Spark broadcasts the dimension if it is small."""
    return facts.join(dim, key, how)


def existence_split(requests: DataFrame, known: DataFrame, key: str, known_key: str | None = None,
                    flag: str = "is_known") -> DataFrame:
    """Flag each request whose key is among ``known`` keys; a NULL key is never known.

    A left-semi join and a left-anti join would split the table in two; the
    flag form keeps one output with the same rows, and the distinct known keys
    are de-duplicated map-side before the join so repeats never multiply rows.
    """
    known_key = known_key or key
    keys = known.select(F.col(known_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True)).withColumn("_spread", F.lit(0))
    # Requests without a key match nothing; a number of their own keeps them from meeting in one task.
    own = F.pmod(F.xxhash64(*[F.col(c) for c in requests.columns]), F.lit(NULL_SPREAD)).cast("int")
    asked = requests.withColumn("_asked", F.when(F.col(key).isNull(), own).otherwise(0))
    out = asked.join(keys, (asked[key] == keys["_key"]) & (asked["_asked"] == keys["_spread"]), "left")
    return out.select(*requests.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))
