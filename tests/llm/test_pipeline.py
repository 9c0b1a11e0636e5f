"""End-to-end pipeline tests on a corpus seeded with cases for each stage."""

import pyarrow as pa

import corpus_pipeline
from lodgewind.runtime import store
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    write_corpus,
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    # The benchmark item and the bylines are synthetic.
    benchmark_item = generate_text("item", 30)
    rows = [
        (n, f"{generate_text(n, 80)}\nHome | Shop | Contact", "shop") for n in range(8)
    ]
    for n in (10, 11, 12):
        rows.append(
            (
                n,
                f"Written by {generate_text(-n, 1)} on day {n}\n{generate_text(n, 80)}",
                f"blog {n}",
            )
        )
    rows += [
        (20, generate_text(0, 80), "mirror"),
        (21, replace_words(generate_text(1, 80), 40), None),
        rows[2],
    ]
    rows += [
        (22, f"{replace_words(generate_text(4, 80), 40)} {generate_text(22, 1)}", None)
    ]
    rows += [
        (30, f"{generate_text(30, 50)} {replace_words(benchmark_item, 5, 15, 25)}"),
        (None, generate_text(31, 30_000)),
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:7])]
    data_dir = write_corpus(tmp_path, [], [benchmark_item])

    docs = documents(spark, rows, "kept", "token_ids", "overlaps")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name)
        output_rows = docs.collect()
        assert docs.columns == DOCUMENT_SCHEMA.names and all(
            r.n_chars == len(r.text) for r in output_rows
        )
        texts_by_stage[name] = {row.doc_id: row.text for row in output_rows}

    clean_ids = {*range(8), 10, 11, 12, None}
    assert set(texts_by_stage["quality_rules"]) == clean_ids | {20, 21, 22, 30}
    # Near-duplicate 21 shares its original's template; 22 is one word longer, so its template differs.
    assert set(texts_by_stage["line_dedup"]) == clean_ids | {20, 22, 30}
    assert texts_by_stage["quality_rules"][3] == generate_text(
        3, 80
    ) and texts_by_stage["line_dedup"][11] == generate_text(11, 80)
    assert set(texts_by_stage["near_dedup"]) == clean_ids | {30}
    assert set(texts_by_stage["decontaminate"]) == clean_ids
    encoded = corpus_pipeline.tokenise(spark, docs, data_dir).collect()
    assert len(encoded) == len(clean_ids) and all(
        r.n_tokens == len(r.token_ids) > 80 for r in encoded
    )


def test_pipeline_handles_empty_corpus(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).collect() == []


def test_tokenise_limits_arrow_batch_size(spark, no_corpus_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    corpus_pipeline.tokenise(spark, docs, no_corpus_dir)
    assert (
        max(
            row.size
            for row in docs.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 5 << 20
    )
