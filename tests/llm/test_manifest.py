"""The manifest against hash trees built in plain Python. All records are made up."""

import zlib
from hashlib import sha256

import pytest

from plover.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def record(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes`` and, for each, the siblings on its way, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            pair = at[i] // 2 * 2
            path.append((nodes[pair:at[i]], nodes[at[i] + 1:pair + 2]))
            at[i] //= 2
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node, path):
    for before, after in path:
        node = digest("".join([*before, node, *after]))
    return node


def expected(rows):
    """What ``document_manifest`` should return for (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang),
                    key=lambda r: (r[0] is not None, r[0] or 0, record(*r))) for lang in langs]
    climbed = [climb([record(*r) for r in tree]) for tree in trees]
    root, tops = climb([subroot for subroot, _ in climbed])
    found = []
    for tree, (subroot, paths), top in zip(trees, climbed, tops):
        for r, path in zip(tree, paths):
            changed = r
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None:
                changed = (*r[:3], r[3] + 1, r[4])
            end = fold(record(*changed), path + top)
            siblings = "".join("".join(before + after) for before, after in path + top)
            found.append((r[0], record(*r), subroot, root, digest(siblings), end, end == root))
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_proofs_equal_plain_trees(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rows = [(i, f"s{i % 3}", ["en", "de", None, "é", ""][i % 5 if i % 4 else 0],
             None if i % 6 == 0 else i, None if i == 8 else f"tëxt {i}" * (i % 3)) for i in range(41)]
    rows += [rows[5], rows[5], (None, None, None, None, None), (3, "other", "en", 1, "x"), (99, "s", "xx", 7, "")]
    spark.createDataFrame(
        [(*r, "extra") for r in rows],
        "doc_id long, source string, lang string, n_chars long, text string, digest string",
    ).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(expected(rows), key=order)
    assert {r[-1] for r in found} == {True, False}


def test_one_record_and_none(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for name, rows in (("one", [(1, "s", "en", 2, "ab")]), ("none", [])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = [tuple(r) for r in manifest.document_manifest(spark, f"{tmp_path}/{name}").collect()]
        assert found == (expected(rows) if rows else [])
