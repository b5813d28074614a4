from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from searchtrail.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, random_text, random_words


def write_tables(spark, data_dir, rows, label_rows):
    docs_df = make_documents_df(spark, rows, "lang", "source").selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: f"{random_text(rng, 150)}\nshared footer line" for doc_id in range(40)
    }
    # Deliberately corrupted texts, an exact duplicate, a near-duplicate, and edge cases.
    texts |= {doc_id: "### ".join(random_words(rng, 150)) for doc_id in range(40, 60)}
    texts |= {
        60: texts[0],
        61: f"new start {texts[1]}",
        62: None,
        63: "",
        None: random_text(rng, 150),
    }
    texts[64] = random_text(rng, 30_000)
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        [*rows, rows[2]],
        [(doc_id, int(doc_id < 40)) for doc_id in range(5, 55)],
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        stage_outputs.append(docs_df.collect())
    filtered, trimmed, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    clean_ids = [*range(40), 64, None]
    assert filtered == Counter([*clean_ids, 2, 60, 61])
    assert trimmed == Counter([*clean_ids, 2, 61])
    assert [row.doc_id for row in stage_outputs[1] if "footer" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert deduplicated == Counter(clean_ids)
    assert max(mixed.values()) == 2 and set(mixed) <= set(clean_ids)
    assert encoded == mixed and all(
        row.n_tokens == len(row.ids) > 0 for row in stage_outputs[4]
    )


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
