from __future__ import annotations

from corpus_pipeline import known_language, one_of_each_group, packed, without_repeated_passages


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    near = first + " more"
    rows = [(5, other), (3, near), (2, first), (5, other), (2, near), (5, third), (None, first), (2, first)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, first), (5, other), (5, third), (None, first)], key=str)


def test_no_text_is_lost_when_the_table_is_cut_anew(spark, tmp_path):
    """The number of partitions follows the cores, which change while a job runs on a cluster."""
    rows = [(i, " ".join(f"w{i % 200}x{k}" for k in range(30)), i) for i in range(400)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(3).write.parquet(path)
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "2"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = one_of_each_group(spark, spark.read.parquet(path), "")
        spark.conf.set("spark.sql.files.minPartitionNum", "16")
        got = sorted(tuple(r) for r in kept.collect())
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == rows[:200]


def test_each_stage_keeps_what_it_should(spark):
    """Two made-up languages; a passage that two documents share is cut from the later one."""
    german = "der hund und die katze sind nicht auf dem dach weil es regnet und sie schlafen".split()
    english = "the dog and the cat are not on the roof because it rains and they sleep".split()
    shared = " ".join(f"shared{k}" for k in range(25))
    rows = []
    for i in range(120):
        words = german if i % 2 else english
        own = " ".join(words[(i + k) % len(words)] + ("" if k % 5 else f" {words[k % 7]}{i}") for k in range(30))
        rows.append((i, own + (f" {shared}" if i in (10, 11) else ""), "de" if i % 2 else "en", 0))
    rows += [(500, "1234 5678", "en", 0), (501, None, "de", 0), (502, "der hund und die katze", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    known = known_language(spark, docs, "").collect()
    assert {r.doc_id for r in known} == {*range(120), 502}
    assert {r.doc_id: r.lang for r in known}[502] == "de"
    cut = {r.doc_id: r for r in without_repeated_passages(spark, docs.where("doc_id < 120"), "").collect()}
    assert "shared0" in cut[10].text
    assert "shared0" not in cut[11].text
    assert cut[11].n_chars == len(cut[11].text)
    places = packed(spark, docs, "").collect()
    assert {r.doc_id for r in places} == {r[0] for r in rows}
    ends = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
