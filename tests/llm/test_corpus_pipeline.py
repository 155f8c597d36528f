"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kithstars.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from kithstars.llm.tokenizing import get_tokenizer_path
from kithstars.sources.scratch import materialize
from tests.comparison import rows_of
from tests.llm.corpus import make_documents, make_edge_case_documents, prose


def test_packed_tokens_reflect_every_stage(spark, tmp_path, shared_folder):
    passage = prose("passage", 70)
    original = prose("original", 2_000)
    clean_texts = {n: prose(n) for n in range(6)}
    texts = [f"{text}\nSubscribe now" for text in clean_texts.values()]
    texts += ["too short", original, original, original + " more"]
    texts += [f"{prose(10)}<{passage}>", f"[{passage}]{prose(11)}"]
    # Dummy password for testing only.
    texts += [f"{prose(12)} password = hunter2hunter2"]
    expected = clean_texts | {7: original, 10: f"{prose(10)}<>", 11: f"[]{prose(11)}"}
    expected[12] = f"{prose(12)} password = [SECRET]"

    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start")
    tokens_by_doc = {}
    for doc_id, ids in rows_of(chunks_df.select("doc_id", "ids")):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END_OF_DOCUMENT_ID]
        for doc_id, text in expected.items()
    }
    assert len(list(shared_folder.iterdir())) == 1


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 5, 6, 6, 6, 8]),
        ("simhash_near_dedup", [None, -1, 1, 5, 6, 6, 8, 9, 10]),
        ("suffix_array_dedup", [None, -1, 1, 2, 3, 5, 6, 8]),
        ("secret_scan", [None, -1, 1, 2, 3, 5, 6, 6, 6, 8, 9, 10]),
    ],
)
def test_stage_returns_valid_documents_for_edge_case_rows(spark, name, kept):
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, make_edge_case_documents(spark), "")
    )
    assert result_df.dtypes == make_documents(spark, []).dtypes
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept
    assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
