"""Vector and topic line parsing, including malformed lines."""

from pyspark.sql import functions as F

from sparsvm.operators import corpus as C
from sparsvm.sources import topics as T
from sparsvm.sources import vectors as S


# Vector and topic lines below are made up for the tests.


def _lines(spark, values):
    return spark.createDataFrame([(i, "train", v) for i, v in enumerate(values)], "line_id bigint, shard string, value string")


def test_line_with_irregular_spaces_and_bias(spark):
    df = _lines(spark, [" 2048 3:0.25 17:1.5  950:8.75 "])
    row = S.vector_examples(df).collect()[0]
    assert row.doc_id == 2048
    assert row.features == {0: 1.0, 3: 0.25, 17: 1.5, 950: 8.75}


def test_derived_lines(spark):
    values = ["7", "8 3:1 3:2", "9 0:5 1:1e-2", "\t10\t4:2:extra", "", "x 1:2", "11 5", "12 1:abc", "   ",
              "13 47237:1", "0014 47236:0 5:0.0"]
    parsed = {r.line_id: r for r in S.parse_vector_lines(_lines(spark, values)).collect()}
    assert parsed[0].features == {0: 1.0} and parsed[0].doc_id == 7
    assert parsed[1].features == {0: 1.0, 3: 2.0}
    assert parsed[2].features == {0: 1.0, 1: 0.01}
    assert parsed[3].features == {0: 1.0, 4: 2.0} and parsed[3].doc_id == 10
    for i in (4, 5, 6, 7, 8, 9):
        assert parsed[i].reason is not None and parsed[i].features is None
    assert parsed[9].reason == "index out of range"
    assert parsed[10].doc_id == 14 and parsed[10].features == {0: 1.0, 47236: 0.0, 5: 0.0}


def test_plain_lines_parse_like_any_other(spark):
    plain = ["21  3:0.25 17:1.5e-3 950:-8", "22", "23 0:4 1:2.", "24 5:1 3:2 5:3", "25 47236:1 47237:1", "26 1:2 3"]
    # A further field behind a value is ignored, a tab parts tokens like a space.
    other = [v.replace(" ", "\t") + ":x" * (":" in v.split()[-1]) for v in plain]
    rows = [(r.doc_id, r.features, r.reason) for r in S.parse_vector_lines(_lines(spark, plain + other)).orderBy("line_id").collect()]
    assert rows[:6] == rows[6:]
    assert rows[0] == (21, {0: 1.0, 3: 0.25, 17: 0.0015, 950: -8.0}, None)
    assert rows[3][1] == {0: 1.0, 3: 2.0, 5: 3.0} and rows[4][2] == "index out of range"


def test_scan_flags_without_bias_or_range_check(spark):
    rows = {r.line_id: r for r in S.scan_sparse_vectors(_lines(spark, ["7", "13 47237:1 13:2", "12 1:abc"])).collect()}
    assert rows[0].valid and rows[0].features == {}
    assert rows[1].valid and rows[1].features == {47237: 1.0, 13: 2.0}
    assert not rows[2].valid and rows[2].doc_id is None and rows[2].features is None


def test_lines_plus_quarantine_equal_input(spark, tmp_path):
    values = ["1 1:1", "", "x 1:2", "2 2:2", "3 99999:1"]
    examples, quarantine = S.ingest_vector_shards(_lines(spark, values), str(tmp_path / "out"))
    assert examples.count() + quarantine.count() == len(values)
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_topics_and_labels(spark):
    lines = ["CCAT 1 1", "ECAT 1 1", "GCAT 2 1", "ccat 3 1", "CCAT 5 1", "CCAT 6 1 ", " CCAT 7 1",
             "CCAT  8 1", "CCAT\t9\t1", "CCAT", "CCAT x1 1", "CCAT 10 1 extra"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    rows = {r.line_id: r for r in T.scan_topic_assignments(df).collect()}
    assert [i for i, r in sorted(rows.items()) if r.valid] == [0, 1, 2, 3, 4, 5, 11]
    labels = {r.doc_id: r.label for r in C.topic_labels(T.topic_rows(df)).collect()}
    assert labels == {1: True, 2: False, 3: False, 5: True, 6: True, 10: True}
    vectors = spark.createDataFrame([(i, i, "train", {0: 1.0}) for i in (1, 2, 3, 4)],
                                    "line_id bigint, doc_id bigint, shard string, features map<int,double>")
    kept = sorted(r.doc_id for r in C.attach_labels(vectors, C.topic_labels(T.topic_rows(df))).collect())
    assert kept == [1, 2, 3]
