"""The conversation trie against one built turn by turn."""

from collections import defaultdict
from hashlib import sha256

import pytest

from tillroll.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_turns int, t1 string, node_a long"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(found[c][0] for c in children[node]) or 1
        found[node] = leaves, own + sum(found[c][1] for c in children[node])
    rows = set()
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children[node]), *found[node], sha256(ends.encode()).hexdigest()))
    return rows


# turns made up for the test
TALKS = {
    5: [("user", "hello"), ("assistant", "hi"), ("user", "bye")],
    3: [("user", "hello"), ("assistant", "hi"), ("user", "more")],
    -9: [("user", "hello"), ("assistant", "hi")],
    70_000: [("user", "hello"), ("assistant", "hi")],
    8: [("", ""), ("", "")],
    9: [("user", "hellouser"), ("", "x")],
    10: [("user", str(i % 3)) for i in range(40)],
    11: [("user", str(i % 3)) for i in range(37)] + [("user", "Ünï\n中")],
    12: [("user", str(i % 3)) for i in range(16)],
    13: [],
    14: [],
}


@pytest.mark.parametrize("width", [3, 8])
def test_equals_trie_built_turn_by_turn(spark, width):
    rows = [(c, None if i == 0 else i, role or None, text or None, 7, "t", 1) for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 7, "t", 1))
    ids = spark.createDataFrame([(c,) for c in [*TALKS, 13, None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, width).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == trie_of(TALKS)


def test_many_equal_conversations_and_none(spark):
    same = {c: [("user", "one"), ("user", "two")] for c in range(9000)}
    rows = spark.range(9000).selectExpr("id AS conv_id", "explode(array(1L, 2L)) AS turn", "'user' AS role")
    rows = rows.selectExpr("*", "if(turn = 1, 'one', 'two') AS text")
    assert set(map(tuple, prefix_trie(rows).collect())) == trie_of(same)
    assert prefix_trie(rows.limit(0)).count() == 0
