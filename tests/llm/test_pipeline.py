"""The whole corpus pipeline on a small corpus made up for the test, with odd rows and clashing columns."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, n_chars long, toxicity string, secrets string, n_words int"


def made_up_corpus():
    draw = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(80)
    texts = {i: text(120) for i in range(60)}
    texts[60] = texts[3]  # a copy
    texts[61] = texts[4].replace("word1 ", "word2 ", 1) + " end"  # nearly one
    texts[62], texts[63] = text(60) + " " + passage, text(70) + " " + passage + " " + text(9)
    texts[64] = text(20) + " password = Zx81kQpL0aab " + text(20)  # not a real credential
    texts |= {65: None, 66: "", 67: " \n", 68: "you vile hateful idiot scum " * 12}
    toxic = {i: "hateful vile idiot scum trash you " * 5 + text(10) for i in range(100, 140)}
    labels = [(i, 1, 0) for i in range(60)] + [(i, 0, 1) for i in toxic]
    rows = [(i, t, len(t or ""), "kept", "kept", i) for i, t in (texts | toxic).items()]
    return rows + rows[:1], labels, passage


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Rows after each stage, by its name."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, labels, _ = made_up_corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = corpus_pipeline.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        found[name] = docs
    return found


def test_stages_keep_all_columns_as_they_came(stages):
    for name in ("toxicity", "near duplicates", "repeated passages", "secrets"):
        assert stages[name].columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert stages[name].where("toxicity != 'kept' OR secrets != 'kept' OR n_words != doc_id").count() == 0, name


def test_each_stage_does_its_part(stages):
    ids = lambda name: {r["doc_id"] for r in stages[name].select("doc_id").collect()}
    text = lambda name, i: stages[name].where(F.col("doc_id") == i).first()["text"]
    passage = made_up_corpus()[2]
    assert ids("toxicity") == set(range(68))
    assert ids("near duplicates") == set(range(68)) - {60, 61}
    assert stages["near duplicates"].count() == 66
    assert passage in text("repeated passages", 62) and passage not in text("repeated passages", 63)
    assert "Zx81kQpL0aab" in text("repeated passages", 64) and "Zx81kQpL0aab" not in text("secrets", 64)
    packed = {i for r in stages["packing"].collect() for i in r["doc_ids"]}
    assert packed == ids("secrets")


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
