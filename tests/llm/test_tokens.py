import random
import tempfile
import zlib

import numpy as np

from plover.llm import bpe, token_files


def test_prefix_tables_equal_plain_merging(spark, docs, odd_texts, tokenizers_dir):
    import tiktoken

    ranks = bpe.read_ranks(bpe.vocabulary_path(tokenizers_dir))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = bpe.encode_texts(docs, bpe.vocabulary_path(tokenizers_dir)).collect()
    got = sorted((r["doc_id"] or 0, bytes(r["ids"]), bytes(r["decoded"])) for r in found)
    want = sorted((i or 0, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes(),
                   (t or "").encode()) for i, t in odd_texts)
    assert got == want


def test_edits_rebuild_the_table_around_them(tokenizers_dir):
    encoder = bpe.PrefixEncoder(bpe.read_ranks(bpe.vocabulary_path(tokenizers_dir)))
    rng = random.Random(2)
    data = bytes(rng.choice(b"abcdefgh ") for _ in range(3_000))
    table = bpe.PrefixTable(encoder, data)
    rebuilt = table.replace(1_000, 1_010, b"hello")
    assert table.lengths == bpe.PrefixTable(encoder, table.data).lengths
    assert rebuilt < 1_000


def test_token_files_read_back(spark, docs, odd_texts, tokenizers_dir):
    from tokenizers import Tokenizer

    vocabulary = f"{tokenizers_dir}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(vocabulary)
    files = token_files.write_token_files(docs, vocabulary, tempfile.mkdtemp(prefix="plover-tokens-"))
    got = token_files.read_token_files(files).orderBy("start").collect()
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [0] for _, t in odd_texts]
    checks = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(
        (i or 0, len(x), checks(x)) for (i, _), x in zip(odd_texts, ids))
    starts = np.cumsum([0] + [r["n_tokens"] for r in got])
    assert [r["start"] for r in got] == list(starts[:-1])
    assert [r["doc_id"] or 0 for r in got] == sorted(i or 0 for i, _ in odd_texts)
    first = files.where("part = 0").first() or files.first()
    values, mask = token_files.read_sequence(first["path"], 0)
    assert len(values) == len(mask) == token_files.SEQUENCE_IDS
    assert token_files.read_token_files(token_files.write_token_files(
        docs.limit(0), vocabulary, tempfile.mkdtemp(prefix="plover-tokens-"))).count() == 0
