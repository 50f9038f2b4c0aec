"""The corpus pipeline on made-up documents planted with each case a stage must catch."""

import random

import corpus_pipeline


def test_stages_catch_planted_cases_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    clean = {i: say(80) for i in range(40)}
    passage = say(30)
    docs = clean | {
        100: clean[3], 101: "x " * 100, 102: "few words", 103: None, 104: "", 105: say(40) + " " + clean[7][:200] + " " + say(40),
        106: say(30) + " " + passage + " " + say(30)}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns
        table = spark.createDataFrame(out.collect(), table.schema)
        left.append({r["doc_id"]: r["text"] for r in table.collect()})
    assert set(left[0]) == set(clean) | {100, 105, 106}
    assert set(left[1]) == set(clean) | {105, 106}
    assert {i: left[2][i] for i in clean} == clean and clean[7][:200] not in left[2][105]
    assert set(left[3]) == set(clean) | {105}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean) | {105}
