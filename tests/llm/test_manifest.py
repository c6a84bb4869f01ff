"""The manifest against a plain tree built level by level."""

import hashlib
import random

import pytest

from marketlens.llm import manifest

FIELDS = ("doc_id", "source", "text")


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Top node, and each leaf's siblings from the bottom up."""
    paths, where, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, k in zip(paths, where, strict=True):
            path += [x for i, x in enumerate(nodes[k - k % 3:k - k % 3 + 3]) if i != k % 3]
        nodes, where = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [k // 3 for k in where]
    return nodes[0], paths


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in groups[s]]) for s in names]
    root, above = _tree([top for top, _ in trees])
    return root, sorted((str(row[0]), _leaf(row), top, _h(*path, *over)) for s, (top, paths), over in zip(names, trees, above, strict=True)
                        for row, path in zip(groups[s], paths, strict=True))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_plain_tree(spark, levels):
    """Also with blocks so small that a group takes many tiers of them."""
    rng = random.Random(levels)
    sizes = {None: 4, "": 1, "web": 65, "é": 27, "Z": 10, "z\n": 2, "one": 1, "猫": 3}
    ids = rng.sample(range(10**10), sum(sizes.values()))
    rows = [(ids.pop(), source, rng.choice([None, "", "a\nb", "é", str(k)])) for source, n in sizes.items() for k in range(n)]
    rows += [(None, "web", "no id"), (7, "web", "twice"), (7, "web", "twice"), (7, "web", "other")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, text string, root string, at string").repartition(4)
    found = manifest.build_manifest(table, FIELDS, levels=levels).withColumn("proof", manifest.path_digest()).withColumn("folded", manifest.fold_path("received"))
    found = found.collect()
    root, wanted = _plain(rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.proof) for r in found) == wanted
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_changed_rows_do_not_verify(spark):
    table = spark.createDataFrame([(i, "s", f"line\n{i}") for i in range(20)], "doc_id long, source string, text string")
    changed = manifest.row_digest(["doc_id", "source", manifest.F.expr("if(doc_id < 5, replace(text, '\\n', ''), text)")])
    found = manifest.build_manifest(table, FIELDS, received=changed).where(manifest.fold_path("received") == manifest.F.col("root"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(5, 20))


def test_no_rows_and_one_row(spark):
    table = spark.createDataFrame([(3, None, None)], "doc_id long, source string, text string")
    assert manifest.build_manifest(table.limit(0), FIELDS).count() == 0
    only = manifest.build_manifest(table, FIELDS).first()
    assert only.leaf == only.subroot == only.root == _leaf((3, None, None)) and only.path == []


def test_positions_address_the_log():
    for leaves in range(1, 90):
        height = manifest.tree_height(leaves)
        level, nodes = 0, [str(k) for k in range(leaves)]
        log = manifest.append_log(nodes, height)
        for level in range(height + 1):
            assert nodes == [log[manifest.log_position(level, k, leaves, height)] for k in range(len(nodes))]
            nodes = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
