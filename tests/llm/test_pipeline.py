import corpus_pipeline

# Made up for the test: sound and poor texts that the ratings tell apart.
SOUND = [f"the quiet river number {i} runs past mill {i * 7} and garden {i * 13} towards the sea" for i in range(60)]
POOR = [f"@@ {i} ## {i * 3} $$ %% ^^ && {i * 5}" for i in range(60)]


def _write(spark, folder, rows, labels):
    columns = "doc_id long, text string, lang string, source string, n_chars int, extra string"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_each_sound_text_once(spark, tmp_path):
    rows = list(enumerate(SOUND + POOR)) + [(500, SOUND[3]), (5, SOUND[4]), (None, "the quiet river has no number"), (501, None), (4, SOUND[4])]
    mail = "write to the miller of the quiet river at jane@example.org and to nobody else by the sea"
    labels = [(i, 1, 0) for i in range(60)] + [(i, 0, 0) for i in range(60, 120)]
    _write(spark, str(tmp_path), [*rows, (502, mail)], labels)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns
            docs = spark.createDataFrame(found.collect(), docs.schema)
        seen[name] = found.collect()
    assert {r.text for r in seen["quality"]} == {*SOUND, "the quiet river has no number", mail}
    assert sorted(r.text for r in seen["exact_dedup"]) == sorted({r.text for r in seen["quality"]})
    assert {r.doc_id for r in seen["exact_dedup"] if r.text == SOUND[4]} == {4}
    assert {r.text for r in seen["near_dedup"]} <= {r.text for r in seen["exact_dedup"]}
    redacted = [r for r in seen["personal_data"] if "<email>" in r.text]
    assert [r.text for r in redacted] == [mail.replace("jane@example.org", "<email>")]
    assert all(r.n_chars == len(r.text) for r in seen["personal_data"])
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["personal_data"]}
    assert sorted(map(tuple, corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "length").collect()), key=str) == sorted(
        ((r.doc_id, r.start, r.length) for r in seen["packing"]), key=str)


def test_no_documents(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
