"""Tests for the corpus pipeline. The insults, benchmark item and email address are synthetic."""

import random
from pathlib import Path

import corpus_pipeline
from snapsift.llm.tables import SCHEMAS, load_table
from snapsift.llm.workspace import workspace
from snapsift.runtime.scratch import materialize, get_shared_root
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support import write_parquet


def write_corpus(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(11)
    texts = {doc_id: " ".join(generate_random_words(rng, 80)) for doc_id in range(120)}
    toxic_ids = set(range(0, 100, 4))
    benchmark_text = " ".join(generate_random_words(rng, 20))
    texts |= {doc_id: f"{texts[doc_id]} slimy zorg" for doc_id in toxic_ids}
    texts |= {
        101: texts[100],
        102: f"{texts[100]} more",
        103: f"{texts[103]} {benchmark_text}",
        104: "write to a@b.example",
    }
    texts |= {105: None, 106: "", 107: ""}
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (110, texts[110]), (None, "no id")]
    ]
    labels = [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(80)]
    folder = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    documents_df, outputs = (
        with_conflicting_columns(
            load_table(spark, folder, "documents"), "score", "start"
        ),
        {},
    )
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = materialize(stage(spark, documents_df, folder), name)
        outputs[name] = {row.doc_id: row for row in documents_df.collect()}

    assert texts.keys() - outputs["toxicity"].keys() == toxic_ids
    assert outputs["toxicity"].keys() - outputs["near_duplicates"].keys() == {
        101,
        102,
        None,
    }
    assert outputs["near_duplicates"].keys() - outputs["decontamination"].keys() == {
        103
    }
    redacted = {
        row.doc_id: row.text
        for row in outputs["personal_data"].values()
        if row.text != texts[row.doc_id]
    }
    assert redacted == {104: "write to [EMAIL]"}
    assert outputs["personal_data"][104].n_chars == 16
    assert outputs["packing"].keys() == outputs["decontamination"].keys()
    assert documents_df.count() == len(outputs["packing"])


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_workspace_writes_to_shared_root_and_cleans_up_on_exit(spark):
    shared_root = Path(get_shared_root(spark))
    original_conf = spark.conf.getAll
    original_paths = set(shared_root.iterdir())
    with workspace(spark) as store:
        assert store(spark.range(3), "numbers").count() == 3
        assert len(set(shared_root.iterdir()) - original_paths) == 1
    assert set(shared_root.iterdir()) == original_paths
    assert spark.conf.getAll.items() >= original_conf.items()
