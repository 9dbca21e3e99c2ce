"""Line deduplication, spelling variants and prefix tries against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tempora.llm import line_dedup, prefix_trie, spelling
from tempora.sources.store import new_run_root

# Texts, words and chat turns in this file are made up for the tests.


def line_key(line: str) -> str:
    return line.strip(line_dedup.WHITE_SPACE).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))


def test_each_long_line_stays_in_its_first_document_only(spark):
    common = "A line that MANY documents hold É"
    texts = {n: f"{common}\nown line number {n}\nshort\n" for n in range(0, 60)}
    texts |= {60: None, 61: "", 62: "\n\n", 63: f"  {common.replace('A', 'a')}\t\n{common}", 64: "line\x0b" * 3, 65: "once here only\n" * 3000}
    texts |= {66: "once here only", 67: "ten chars.", 68: " TEN CHARS. ", 69: "nine char", 70: "nine char"}
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()], "doc_id long, text string, lines string").repartition(7)
    got = {r[0]: r[1:] for r in line_dedup.dedup_lines(docs, new_run_root(spark, "lines")).select("document.doc_id", "n_lines", "n_dropped", "kept").collect()}
    owner: dict[str, int] = {}
    for n, text in texts.items():
        for line in (text or "").split("\n"):
            owner.setdefault(line_key(line), n)
    for n, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(line_key(line)) < 10 or owner[line_key(line)] == n]
        assert got[n] == (len(lines), len(lines) - len(kept), "\n".join(kept)), n
    assert len(got) == len(texts)


def test_a_batch_added_again_gives_its_first_result(spark):
    path = new_run_root(spark, "lines")
    first = spark.createDataFrame([(5, "a shared line"), (None, "a shared line"), (7, "another line")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a shared line\nnew line here"), (1, "a shared line\nnew line here")], "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, path, fanout=2)
    assert [(r["id"], r["dropped"]) for r in runs.add(1, first).collect()] == [(None, [0])]
    for _ in range(2):  # the second time as a job that was started again
        runs = line_dedup.LineRuns(spark, path, fanout=2)
        assert [(r["id"], r["dropped"]) for r in runs.add(2, second).collect()] == [(1, [0])]
    assert sum(run.count() for run in runs.runs()) == 3
    assert len(runs.runs()) == 1  # two runs were merged into one


def test_no_documents_have_no_lines(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.dedup_lines(docs, new_run_root(spark, "lines")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_are_all_found_in_blocks_of_any_size(spark, monkeypatch):
    letters = random.Random(1)
    words = {"".join(letters.choices("abé", k=letters.randint(1, 9))) for _ in range(500)}
    words |= {"prefixprefix" + "".join(letters.choices("ab", k=7)) for _ in range(60)} | {"z" * 500, "z" * 501}
    counts = {w: letters.choice([2, 3, 30, 400]) for w in words}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in words if one_edit(word, o))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        expected[word] = [form, None, n, len(near), counts.get(form)]
    for word, row in expected.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        row[1] = root
    for size in (40, 20_000):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        got = {r[0]: list(r[1:]) for r in spelling.group_variants(vocabulary).collect()}
        assert got == expected


def test_words_are_counted_whole_and_only_latin_capitals_change(spark):
    docs = spark.createDataFrame([("Éclairs éCLAIRS x1longword longword-LONGWORD Tooshor",), (None,), ("",)], "text string")
    words = docs.select(F.explode(spelling.letter_runs(F.col("text"), 7)).alias("word"))
    assert {tuple(r) for r in spelling.count_words(words, 7, 1).collect()} == {("Éclairs", 1), ("éclairs", 1), ("longword", 3), ("tooshor", 1)}
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    ends = lambda path: ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    }


def test_trie_equals_plain_python_however_it_is_cut(spark, monkeypatch):
    chance = random.Random(2)
    conversations = {c: [(chance.choice("ua"), chance.choice(["hi", "é", ""])) for _ in range(chance.randint(0, 7))] for c in range(150)}
    conversations |= {c: [("u", "same"), ("a", "answer")] for c in range(12_000, 12_200)} | {-3: [("u", "hi")] * 300}
    rows = [(c, n or None, r or None, t or None) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost")], "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "c long")
    for heavy in (3, 10_000):
        monkeypatch.setattr(prefix_trie, "HEAVY_MEMBERS", heavy)
        assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()} == trie_rows(conversations)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_a_full_queue_spills_and_keeps_its_order():
    queue, items = prefix_trie.SpillingQueue(limit=10), [(n * 7919 % 1000, b"x") for n in range(300)]
    for item in items:
        queue.push(item)
    assert len(queue.items) <= 10
    assert [queue.pop() for _ in items] == sorted(items)
    assert queue.first() is None
