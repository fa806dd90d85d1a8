"""Tests for the built-in jobs and the corpus pipeline on generated, handcrafted and empty tables."""

import hashlib
import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sensorlake.llm import jobs, statements
from sensorlake.llm.__main__ import main
from sensorlake.llm.arrays import TOKEN_ID_DTYPE
from sensorlake.llm.frames import checkpoint_to_storage
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT, generate_text, with_clashing_columns
from tests.together import run_checks_concurrently

STATEMENTS = {
    "exact_copy_groups": statements.EXACT_DUPLICATE_GROUPS_SQL,
    "near_copy_groups": statements.NEAR_DUPLICATE_GROUPS_SQL,
    "near_copy_vectors": statements.NEAR_DUPLICATE_VECTORS_SQL,
    "repeated_passages": statements.REPEATED_PASSAGES_SQL,
}
OTHER_JOBS = [
    "packed_pieces",
    "piece_round_trips",
    "predicted_languages",
    "quality_scores",
    "repeated_bytes",
    "stored_token_ids",
]
TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def texts(spark, fleet_dir):
    return dict(sorted(jobs.table(spark, fleet_dir).select("doc_id", "text").collect()))


@pytest.fixture(scope="module")
def no_corpus(spark, fleet_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in TABLES:
        jobs.table(spark, fleet_dir, name).limit(0).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, no_corpus):
    return run_checks_concurrently(
        request, lambda name: getattr(jobs, name)(spark, no_corpus).collect()
    )


def packed(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, fleet_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{fleet_dir}/{table}.parquet").create_view(table)
        result = getattr(jobs, name)(spark, fleet_dir)
        expected = connection.sql(STATEMENTS[name])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", [*STATEMENTS, *OTHER_JOBS])
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


def test_cli_lists_all_jobs_and_writes_output(spark, fleet_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*STATEMENTS, *OTHER_JOBS} <= set(capsys.readouterr().out.split())
    main(["exact_copy_groups", fleet_dir, str(tmp_path / "groups")])
    expected = jobs.exact_copy_groups(spark, fleet_dir).collect()
    assert_same_rows(spark.read.parquet(str(tmp_path / "groups")), expected)


def test_packed_pieces_match_reference_tokenizer(spark, fleet_dir, texts, library_ids):
    ids = {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    pieces = jobs.packed_pieces(spark, fleet_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(packed(ids[doc_id][start : start + length]))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.002 * total_tokens / 1024


def test_stored_token_ids_match_reference_tokenizer(
    spark, fleet_dir, texts, library_ids
):
    ids = [[*library_ids(text), 2] for text in texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(packed, ids))
    expected = zip(texts, offsets, map(len, ids), checksums)
    assert_same_rows(jobs.stored_token_ids(spark, fleet_dir), expected)


def test_round_trips_match_sentencepiece(spark, fleet_dir, texts):
    processor = SentencePieceProcessor(
        model_file=jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        contents = packed(ids), processor.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in contents))
        )
    assert_same_rows(jobs.piece_round_trips(spark, fleet_dir), expected)


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path, library_ids):
    passage = generate_text(99, 60)
    clean = {n: generate_text(n, 150) for n in range(30)}
    clean[0] += f" {passage}"
    low_quality = {
        n: generate_text(n, 150).upper().replace(" ", "$$$ ") for n in range(30, 40)
    }
    duplicates = {
        40: clean[1],
        41: f"{clean[2]} edited",
        42: f"{passage} {generate_text(42, 150)}",
    }
    rows = [
        (n, text, len(text)) for n, text in (clean | low_quality | duplicates).items()
    ]
    docs = make_df(
        spark,
        [*rows, rows[3], (None, clean[4], None)],
        DOCUMENT | {"n_chars": "bigint"},
    )
    docs = with_clashing_columns(docs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) AS quality").where(
        "doc_id < 40"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    result = docs
    extra_ids_by_stage = [[3, None, 40, 41, 42], [41, 42], [42], [42]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        result = checkpoint_to_storage(stage(spark, result, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        assert_same_rows(result.select("doc_id"), zip([*clean, *extra_ids]))
    assert result.where("n_chars != length(text)").isEmpty()

    ids = defaultdict(bytes)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids[piece.doc_id] += piece.ids
    expected_texts = clean | {42: generate_text(42, 150)}
    assert ids == {
        doc_id: packed([*library_ids(text), 0])
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_tables_and_null_texts(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).isEmpty()
    docs = make_df(spark, [(1, None), (2, ""), (3, " ")], DOCUMENT)
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, no_corpus))
    assert_same_rows(docs.select("doc_id", "doc_tokens"), [(1, 1), (3, 2)])
