"""Test the pipeline end to end on a corpus with injected cases, and each stage on edge cases."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.tokens import Tokenizer
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import get_table_path
from tests.compare import assert_same_rows, get_final_plan
from tests.llm.corpora import documents, generate_words


def generate_text(seed, n_words=120):
    return " ".join(generate_words(random.Random(seed), n_words, "abcdefgh"))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a synthetic corpus: every fifth ID below 100 is toxic; IDs 100+ are injected cases."""
    texts = {i: generate_text(i) + " zork grue zork" * (i % 5 == 0) for i in range(100)}
    texts |= {
        100: texts[1],
        101: texts[2] + " more",
        102: f"grue {generate_text(102)} zork",
    }
    texts |= {
        103: f"{generate_text(103)}<{generate_text(-1, 60)}>",
        104: f"[{generate_text(-1, 60)}]{generate_text(104)}",
    }
    texts[105] = f"{generate_text(105)} {generate_text('item', 12).upper()}"
    texts[1] = texts[100] = generate_text("copied")
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": range(100),
            "toxic": (np.arange(100) % 5 == 0).astype(np.int32),
        },
        "benchmark": {"item_id": [1], "text": [generate_text("item", 30)]},
    }
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), get_table_path(corpus_dir, name))
    return corpus_dir


def test_removes_injected_cases_and_packs_clean_texts_intact(spark, data_dir):
    clean_texts = {i: generate_text(i) for i in range(100) if i % 5}
    clean_texts |= {
        1: generate_text("copied"),
        103: f"{generate_text(103)}<>",
        104: f"[]{generate_text(104)}",
    }
    ids, offsets = Tokenizer().encode(pa.array(clean_texts.values()))
    expected = zip(
        clean_texts, (token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1]))
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_every_stage_handles_edge_cases_and_empty_input(spark, data_dir, with_rows):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, None),
        (3, "twice"),
        (4, generate_text(4, 50_000)),
    ]
    docs_df = documents(spark, [*rows, (3, "twice")] * with_rows)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
    assert_same_rows(docs_df.select("doc_id", "text"), rows * with_rows)
    assert (
        pack(spark, docs_df, data_dir).filter("piece = 0").count()
        == len(rows) * with_rows
    )


@pytest.mark.parametrize("name", ["toxicity", "benchmark_decontamination"])
def test_per_document_stages_scan_once_without_shuffle(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = read_corpus_table(spark, data_dir, "documents")
    plan = get_final_plan(stage(spark, docs_df, data_dir))
    assert plan.count("FileScan") == plan.count("examine(") == 1
    assert "Exchange" not in plan
