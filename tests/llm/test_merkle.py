"""The Merkle manifest against plain hashing of lists. All rows are made up for the test."""

from hashlib import sha256

from queuelens.llm.merkle import merkle_manifest, row_digest

LEAVES = "tree string, id bigint, digest string, claimed string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings to the left and right at every level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def follow(node, proof):
    for left, right in proof:
        node = digest(left, node, right)
    return node


def test_manifest_equals_plain_hashing(spark):
    # The largest group takes more than one block, the smallest have one row.
    sizes = {None: 5, "": 1, "a": 6_570, "b": 9, "z": 28, "é": 1}
    rows = [(tree, i, digest(f"{tree} {i}"), digest(f"changed {i}") if i % 7 == 3 else None) for tree, n in sizes.items() for i in range(n)]
    found = {(r["tree"], r["id"]): r for r in merkle_manifest(spark.createDataFrame(rows[::-1], LEAVES)).collect()}
    assert len(found) == len(rows)
    trees = {tree: plain_tree([row[2] for row in rows if row[0] == tree]) for tree in sizes}
    root, over = plain_tree([subroot for subroot, _ in trees.values()])
    for (tree, (subroot, proofs)), rest in zip(trees.items(), over):
        for i, proof in enumerate(proofs):
            row = found[tree, i]
            assert (row["place"], row["subroot"], row["root"]) == (i, subroot, root)
            assert [tuple(step) for step in row["proof"]] == proof + rest
            changed = i % 7 == 3
            assert row["folded_root"] == follow(digest(f"changed {i}") if changed else row["digest"], proof + rest)
            assert (row["folded_root"] == root) != changed


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    (row,) = merkle_manifest(spark.createDataFrame([("a", 1, digest("x"), None)], LEAVES)).collect()
    assert row["root"] == row["subroot"] == row["folded_root"] == digest("x")
    assert row["proof"] == []
    assert merkle_manifest(spark.createDataFrame([], LEAVES)).collect() == []


def test_repeated_and_null_ids_have_places_of_their_own(spark):
    rows = [("a", 1, digest("x"), None), ("a", 1, digest("x"), None), ("a", None, digest("y"), None)]
    found = merkle_manifest(spark.createDataFrame(rows, LEAVES)).collect()
    assert sorted((r["place"], r["id"]) for r in found) == [(0, None), (1, 1), (2, 1)]
    assert all(r["folded_root"] == r["root"] == digest(digest("y"), digest("x"), digest("x")) for r in found)


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "abc"), (1, "", "abc"), (11, "ab", "c"), (1, "é\n", None)]
    docs = spark.createDataFrame(rows, "n bigint, a string, b string")
    found = [r[0] for r in docs.select(row_digest("n", "a", "b")).collect()]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert found == [digest(*map(value, row)) for row in rows]
    assert len(set(found)) == len(rows)
