"""Reading vector shards, topic files and run logs from real files."""

import gzip
import json

from sparsvm.sources.text_files import import_log_folder, load_text_corpus

# A made-up run log for the tests.
LOG = {"start_time": "2026-03-01T00:00:00Z", "end_time": "2026-03-01T00:00:09Z", "running_time": "9", "running_mode": "Spark",
       "n_workers": 1, "sync_epochs": 5, "accuracy_train": 0.5, "accuracy_val": 0.5, "losses_val": []}


def test_corpus_of_plain_and_compressed_files(spark, tmp_path):
    # Made-up stories; 4 has no topic and one line is broken.
    (tmp_path / "train.dat").write_text("1 3:0.5\n2 4:1.5\n1 3:0.5\nbroken 1:1\n")
    (tmp_path / "test_pt0.dat").write_text("3 5:1.0\r\n4 5:1.0")
    (tmp_path / "test_pt1.dat.gz").write_bytes(gzip.compress(b"2 6:2.0\n"))
    (tmp_path / "topics.gz").write_bytes(gzip.compress(b"CCAT 1 1\nMCAT 2 1\nCCAT 3 1\nbroken\n"))
    out = str(tmp_path / "out")
    found = load_text_corpus(spark, f"{tmp_path}/train.dat", f"{tmp_path}/test_pt*", f"{tmp_path}/topics.gz", out)
    assert sorted((r.shard, r.part, r.doc_id, r.features, r.label) for r in found.collect() if r.shard != "train") == [
        ("test_pt0", "test", 3, {0: 1.0, 5: 1.0}, True), ("test_pt1", "test", 2, {0: 1.0, 6: 2.0}, False)]
    assert sorted((r.doc_id, r.label) for r in found.where("part = 'train'").collect()) == [(1, True), (1, True), (2, False)]
    for part, name in (("train", "train.dat"), ("topics", "topics.gz")):
        bad = spark.read.parquet(f"{out}/{part}/table=quarantine").collect()
        assert [r.shard for r in bad] == [name] and bad[0].reason


def test_log_folder_with_long_empty_and_broken_files(spark, tmp_path):
    folder = tmp_path / "logs"
    (folder / "sub folder").mkdir(parents=True)
    (folder / "a_n1_s50.json").write_text(json.dumps(LOG))
    (folder / "sub folder" / "b+c_n1_s60.json").write_text(json.dumps(LOG, indent=2))
    (folder / "empty.json").write_text("")
    (folder / "cut.json").write_text(json.dumps(LOG)[:-9])
    runs = import_log_folder(spark, str(folder), str(tmp_path / "out")).collect()
    assert sorted((r.file_path, r.subset_size, r.running_time) for r in runs) == [
        ("/a_n1_s50.json", 50, 9), ("/sub folder/b+c_n1_s60.json", 60, 9)]
    bad = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert sorted(r.file_path for r in bad) == ["/cut.json", "/empty.json"]
