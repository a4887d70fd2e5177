"""The Merkle manifest against trees built in plain Python.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from feedlens.llm.manifest import folded, merkle_proofs, path_hash, record_hash


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the (left, right) siblings from the leaf up."""
    level, under, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, under = [digest(*[level[i] for i in run]) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return level[0], paths


def record(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def test_proofs_equal_plain_trees(spark):
    sizes = {None: 4, "": 1, "a": 1, "b": 2, "B": 3, "é": 10, "z": 28, "hot": 400}
    rows = [(i * 7 % 1009, g, f"text {i}\n{g}", "x") for g, n in sizes.items() for i in range(n)]
    rows += [(3, "z", None, "x"), (None, "z", "", "x"), (5, "b", "twice", "x"), (5, "b", "twice", "x")]
    table = spark.createDataFrame(rows, "id long, grp string, text string, path string").repartition(5)
    leaves = table.select("id", "grp", "path", record_hash("id", F.col("text"), "grp").alias("leaf"))
    got = merkle_proofs(leaves, "grp", "id", "leaf")
    assert got.columns == ["id", "grp", "leaf", "subroot", "root", "path"]
    got = sorted((r.id or -1, r.grp or "", r.leaf, r.subroot, r.root, r.proof, r.folded, r.bad) for r in got.select(
        "*", path_hash(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("folded"),
        folded(F.lit("0"), F.col("path")).alias("bad")).collect())
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted(((i, record(i, t, g)) for i, s, t, _ in rows if s == g), key=lambda x: (x[0] is not None, x)) for g in groups}
    trees = [tree([leaf for _, leaf in own[g]]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    want = []
    for g, (subroot, paths), rest in zip(groups, trees, upper, strict=True):
        for (i, leaf), path in zip(own[g], paths, strict=True):
            bad = "0"
            for left, right in path + rest:
                bad = digest(left, bad, right)
            want.append((i or -1, g or "", leaf, subroot, root, digest(*[a + b for a, b in path + rest]), root, bad))
    assert got == sorted(want)


def test_one_row_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "leaf")], "id long, grp string, leaf string")
    row = merkle_proofs(leaves, "grp", "id", "leaf").first()
    assert (row.subroot, row.root, row.path) == ("leaf", "leaf", [])
    assert merkle_proofs(leaves.where("false"), "grp", "id", "leaf").count() == 0
