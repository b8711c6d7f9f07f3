from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from crashcast.llm.shard_files import ShardFolder
from crashcast.llm.tokenizer import Tokenizer
from crashcast.session import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(7000, 40)
CLEAN_DOCS = [
    Doc(doc_id, generate_text(doc_id, 60, lang), lang, f"site{doc_id % 2}")
    for doc_id, lang in enumerate(["en", "de", "ru"] * 30)
]
REJECTED_DOCS = [
    Doc(500, CLEAN_DOCS[0].text, source="site0"),
    Doc(501, CLEAN_DOCS[3].text.upper(), source="site0"),
    Doc(
        502,
        f"{generate_text(502, 50)} {replace_words(BENCHMARK_ITEM, every=9)}",
        source="site0",
    ),
    Doc(503, "αυτό είναι ελληνικό κείμενο", None, "site0"),
    Doc(504, "404 - 500", source="site0"),
]


def _write_tables(spark, folder, docs: list[Doc]) -> str:
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = literal_rows(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _count_decoded_texts(folder: str) -> Counter:
    shards = ShardFolder(folder)
    tokenizer = Tokenizer.load()
    layout = shards.layout()
    tokens = np.stack(list(shards.sequences()))[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()
    ends = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    return Counter(
        tokenizer.decode(tokens[start:end]).decode()
        for start, end in zip([0, *ends + 1], ends)
    )


def test_shards_contain_mix_of_documents_passing_all_filters(spark, tmp_path):
    index_df = corpus_pipeline.run(
        spark,
        _write_tables(spark, tmp_path, [*CLEAN_DOCS, *REJECTED_DOCS, *EDGE_CASE_DOCS]),
        f"{tmp_path}/out",
    )
    text_counts = _count_decoded_texts(f"{tmp_path}/out")
    assert all(text_counts[doc.text] == 2 for doc in CLEAN_DOCS)
    assert text_counts[generate_text(9008, 70)] in (1, 2) and text_counts[
        generate_text(9012, 60_000)
    ] in (1, 2)
    assert set(text_counts) <= {
        doc.text
        for doc in [*CLEAN_DOCS, *EDGE_CASE_DOCS]
        if any(map(str.isalpha, doc.text or ""))
    }
    assert not {doc_id for row in index_df.collect() for doc_id in row.doc_ids} & {
        doc.doc_id for doc in REJECTED_DOCS
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [])).isEmpty()
