"""The hash tree against one built node by node.  All records are made up for the tests."""

import hashlib

import pytest

from tabwright.llm import merkle

COLUMNS = "doc_id long, source string, text string, other string, pos string, tree long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """The root, and for every node the digests before and after it on each level."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                beside = ("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k))
                for i in under[k]:
                    steps[i].append(beside)
        nodes, under = ([sha("".join(nodes[j] for j in run)) for run in runs], [[i for j in run for i in under[j]] for run in runs])
    return nodes[0], steps


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf(*row[:3]), leaf(*row[:2], row[3])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(groups[s])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return sorted(((r[1], s, r[2], trees[s][0], root, tuple(own + above[i]), r[3])
                   for i, s in enumerate(names) for r, own in zip(sorted(groups[s]), trees[s][1])), key=str)


@pytest.mark.parametrize("sizes", [{None: 1}, {"big": 300, "ü": 16, "z": 33, None: 2, "": 1, **{f"s{i}": 2 for i in range(14)}}])
def test_tree_equals_one_built_by_hand(spark, sizes):
    rows = [(i * 7 % n, s, None if i % 9 == 4 else f"Text é {i}", f"text é {i}" if i % 5 else f"Text é {i}", "p", 1)
            for s, n in sizes.items() for i in range(n)]
    rows += [rows[-1]] * (len(rows) > 1)  # a repeated row is a leaf of its own
    proved = merkle.manifest(spark.createDataFrame(rows, COLUMNS), ["doc_id", "source", "text"], received={"text": "other"})
    got = merkle.manifest_digest(proved, keep=["source", "proof", "received_leaf"]).collect()
    assert sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.received_leaf) for r in got),
                  key=str) == plain_manifest(rows)
    assert all(r.verified == (r.received_leaf == r.leaf) == (r.folded_root == r.root) for r in got)
    assert all(r.proof_sha256 == sha("".join(x for step in r.proof for x in step)) for r in got)


def test_an_empty_table_gives_an_empty_result(spark):
    assert merkle.manifest(spark.createDataFrame([], COLUMNS), ["doc_id", "text"]).count() == 0
