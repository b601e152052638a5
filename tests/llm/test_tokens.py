"""Encoding, counting and packing against the tokenizers library."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tillroll.llm import bpe, merges, packing, token_counts


def library(name: str):
    return merges.read_tokenizer(merges.tokenizer_file(name))[0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_round_trip(odd_docs, odd_texts, name):
    encoded = bpe.encode(odd_docs, merges.tokenizer_file(name))
    rows = encoded.collect()
    expected = [library(name).encode(t or "", add_special_tokens=False).ids for _, t in odd_texts]
    assert [(r.doc_id, r.ids) for r in rows] == [(i, ids) for (i, _), ids in zip(odd_texts, expected)]
    decoded = [r.text for r in bpe.decode(encoded, merges.tokenizer_file(name)).collect()]
    assert decoded == [library(name).decode(ids, skip_special_tokens=False) for ids in expected]


def test_digests(odd_docs, odd_texts):
    name = "word_bpe_49k.json"
    for row, (_, text) in zip(bpe.coding_digests(odd_docs, merges.tokenizer_file(name)).collect(), odd_texts):
        ids = library(name).encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library(name).decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_long_pre_tokens_stream():
    """Cutting a stretch anywhere doesn't change its tokens, and little of it is held."""
    _, merge_list, _ = merges.read_tokenizer(merges.tokenizer_file("byte_bpe_50k.json"))
    text = "therestationing" * 400
    whole = merge_list.merged(list(text))
    for size in (1, 7, 500):
        assert list(merge_list.stream(text[i : i + size] for i in range(0, len(text), size))) == whole


def test_merge_list_must_build_tokens_in_order():
    with pytest.raises(ValueError):
        merges.merge_results([("ab", "c"), ("a", "b")])


def test_counts(odd_docs, odd_texts, no_docs):
    name = token_counts.TOKENIZER
    rows = token_counts.count_tokens(odd_docs, merges.tokenizer_file(name)).collect()
    for row, (_, text) in zip(rows, odd_texts):
        n = len(library(name).encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 512)
    assert token_counts.count_tokens(no_docs, merges.tokenizer_file(name)).count() == 0


def test_packing_keeps_every_token_once(odd_docs, odd_texts, no_docs):
    path = merges.tokenizer_file(packing.TOKENIZER)
    rows = packing.pack(odd_docs.coalesce(1), path, with_ids=True).collect()
    expected = sorted(
        [*library(packing.TOKENIZER).encode(t or "", add_special_tokens=False).ids, 0] for _, t in odd_texts
    )
    sequences, documents = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids.tolist()))
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at == parts[0][2] and at & (at - 1) == 0
    assert sum(r.length for r in rows) == sum(map(len, expected))
    single = [sum((ids for _, ids in sorted(p)), []) for (_, n), p in documents.items() if sum(len(i) for _, i in p) == n]
    assert all(ids in expected for ids in single) and len(single) >= 12
    assert packing.pack(no_docs, path).count() == 0
