"""Test the built-in queries and the pipeline on the sample corpus and synthetic corpora."""

import hashlib
import random
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mirrorproof.llm import queries
from mirrorproof.llm.__main__ import main
from mirrorproof.llm.corpus import load_sentencepiece_model
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_simhash
from tests.llm.texts import generate_text, brute_force_components
from tests.support import arrow_table, assert_matches_sql, assert_records

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    documents_pdf = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    return dict(zip(documents_pdf.doc_id, documents_pdf.text.fillna("")))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    "query, decision, label",
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_grades, "keep", "quality"),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, samples, query, decision, label
):
    scored_pdf = query(spark, str(samples / "sf0.1")).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(samples / "sf0.1/labels.parquet")
    )
    assert (held_out_pdf[decision] == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= 0.9


def test_piece_round_trip_hashes_match_sentencepiece(spark, folder, texts):
    reference = SentencePieceProcessor(
        model_proto=load_sentencepiece_model().serialized
    )
    encoded = {doc_id: reference.encode(text) for doc_id, text in texts.items()}
    assert_records(
        queries.piece_round_trip(spark, folder).drop("covered_bytes", "offsets_hash"),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(reference.decode(ids)),
            )
            for doc_id, ids in encoded.items()
        ],
    )


def test_benchmark_leaks_flags_documents_containing_benchmark_items(
    spark, folder, texts
):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_records(
        queries.benchmark_leaks(spark, folder)["doc_id", "contaminated"], expected
    )


def test_archive_revisits_cli_matches_reference_sql(spark, folder, tmp_path):
    main(["archive_revisits", folder, str(tmp_path)])
    assert list(tmp_path.glob("archives/*.warc.gz"))
    result_df = spark.read.parquet(str(tmp_path / "archive_revisits"))
    assert_matches_sql(result_df, folder, queries.ARCHIVE_REVISITS_SQL)


def test_line_token_counts_cover_each_document(spark, folder, texts):
    lines_by_doc = queries.line_token_counts(spark, folder).toPandas().groupby("doc_id")
    assert (lines_by_doc.n_tokens.sum() == lines_by_doc.document_tokens.max()).all()
    assert lines_by_doc.end_char.max().to_dict() == {
        doc_id: len(text) for doc_id, text in texts.items()
    }


def test_shards_preserve_checksums_and_are_balanced_by_bytes(spark, folder, texts):
    shards_pdf = (
        queries.byte_balanced_shards(spark, folder).toPandas().sort_values("doc_id")
    )
    assert list(shards_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8))
    assert (sizes - sizes.mean()).abs().max() <= shards_pdf["size"].max()


def test_simhash_groups_match_brute_force(spark, folder, texts):
    ids = list(texts)
    fingerprints = [reference_simhash(text) for text in texts.values()]
    roots = brute_force_components(
        len(ids), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (n, f"{value:016x}", ids[root])
        for n, value, root in zip(ids, fingerprints, roots)
    ]
    assert_records(
        queries.simhash_groups(spark, folder).drop("component_size"), expected
    )


def test_personal_data_includes_reference_pii_spans(spark, folder, texts):
    for row in queries.personal_data(spark, folder).collect():
        base_spans = sorted(
            reference_pii_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        span_strings = [":".join(map(str, span)) for span in base_spans]
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert sum(row[1:5]) == len(base_spans) and set(span_strings) <= set(
            row.spans.split(",")
        )


def test_each_pipeline_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(17)
    benchmark_item, texts = generate_text(rng, 30), [
        generate_text(rng, 120) for _ in range(120)
    ]
    # The insults and the email address are made up for the test.
    toxic_ids = range(0, 120, 6)
    for n in toxic_ids:
        texts[n] += " twerp dimwit stinker"
    texts += [
        texts[1].upper(),
        f"{generate_text(rng, 50)} {benchmark_item}",
        "Mail ada@example.com now",
        None,
        "",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, "web", 0) for n, text in [*enumerate(texts), (2, texts[2])]
        ],
        labels=[(n, 1, int(n in toxic_ids)) for n in range(100)],
        benchmark=[(0, benchmark_item)],
    )
    result_pdf = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
        .toPandas()
        .set_index("doc_id")
    )

    remaining_ids = set(range(len(texts)))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, (toxic_ids, {120, 124}, {121}, ())
    ):
        stage_pdf, remaining_ids = pd.read_parquet(
            tmp_path / "out" / name
        ), remaining_ids - set(removed_ids)
        assert list(stage_pdf.columns) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert set(stage_pdf.doc_id) == remaining_ids
    texts[122] = "Mail [EMAIL] now"
    assert len(result_pdf) == len(remaining_ids) and result_pdf.text.to_dict() == {
        n: texts[n] for n in remaining_ids
    }
    assert result_pdf.lossless.all() and (
        result_pdf.n_chars[122],
        result_pdf.n_tokens[123],
    ) == (16, 0)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.archive_revisits, queries.quality_grades]
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
