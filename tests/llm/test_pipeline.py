import corpus_pipeline
from tessera.llm import near_duplicates

from tests.conftest import data_dir

from .conftest import prose


def test_stages_keep_the_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == count


def test_stages_on_an_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_near_duplicates_by_five_words(spark, documents):
    # Two changed words in 80 leave 69 of 85 shingles of four words (0.81), but 66 of 86 of five (0.77).
    words = prose(1, 80).split()
    changed = [w + "x" if i in (20, 50) else w for i, w in enumerate(words)]
    docs = documents([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words))])
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 1
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
