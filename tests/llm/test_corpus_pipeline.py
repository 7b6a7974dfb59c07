"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_documents_without_an_id_stay_and_tokens_decode_to_the_text(spark):
    rows = [(None, "one two three"), (1, "one two three"), (2, "one two three"), (None, None), (3, "été 漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    got = [(r.doc_id, r.text, r.decoded_text) for r in corpus_pipeline.tokenize(spark, left, "").collect()]
    want = [(i, text, text or "") for i, text in rows if i != 2]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_python_workers_get_few_documents_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = "SELECT max(n) FROM {rows}"
    with corpus_pipeline.few_documents_at_once(spark, 10):
        rows = spark.range(100, numPartitions=1).mapInArrow(
            lambda batches: (b.from_pydict({"n": [b.num_rows]}) for b in batches), "n long"
        )
        assert spark.sql(sizes, rows=rows).first()[0] == 10
    assert spark.conf.get(name) == before
