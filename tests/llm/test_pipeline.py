"""The whole corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own_cases_and_keeps_the_rest(spark, scratch):
    rng = random.Random(6)
    text = lambda n: " ".join(f"word{rng.randrange(9000)}" for _ in range(n))
    good = {i: text(120) for i in range(12)}
    item = text(30)
    rows = [(i, f"{t}\nShared line of many sites", f"site{i}") for i, t in good.items()]
    rows += [(100, good[0] + " more", "copy"), (101, text(60) + " " + item + " " + text(60), "leak"), (102, "too short", "junk"),
             (103, None, None), (104, "", "empty"), (3, rows[3][1], "site3")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == sorted(good.items())
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(good) and all(r["length"] & (r["length"] - 1) == 0 for r in pieces)
