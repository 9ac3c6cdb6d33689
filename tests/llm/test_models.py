"""Toxicity and language on held-out texts; chat logs against brute force."""

from __future__ import annotations

import os
import random

from rows import odd_table, prose, table

from marquee.llm import chat, language, toxicity


def labelled(count, seed):
    """Made-up prose; every fourth text holds invented slurs."""
    source, out = random.Random(seed), []
    for k in range(count):
        words = prose(seed * 10_000 + k, 80).split(" ")
        if k % 4 == 0:
            for _ in range(4):
                words.insert(source.randrange(len(words)), source.choice(["zorgwump", "quixblat", "vumpkroz"]))
        out.append((" ".join(words), int(k % 4 == 0)))
    return out


def test_toxic_texts_score_higher(spark):
    known, held_out = labelled(240, 1), labelled(100, 2)
    model = toxicity.fit(*zip(*known, strict=True))
    rows = table(spark, [t for t, _ in held_out])
    scores = {r.doc_id: r.score for r in toxicity.with_score(rows, model).collect()}
    right = sum((scores[k] >= 0.5) == bool(y) for k, (_, y) in enumerate(held_out, 1))
    assert right >= 95
    clean = toxicity.without_toxic(rows, model)
    assert clean.columns == rows.columns and clean.count() == sum(s < 0.5 for s in scores.values())


def test_toxic_wording_of_a_small_language_counts():
    """One toxic text in thirty is in a second made-up language, with invented slurs of its own."""
    source = random.Random(5)

    def text(small, toxic):
        words = ["".join(source.choices("klmnopqrst" if small else "abcdefghij", k=source.randint(3, 8))) for _ in range(80)]
        for _ in range(5 * toxic):
            words.insert(source.randrange(len(words)), source.choice(["uvuzwyx", "yxwuvzu"] if small else ["zorgwump", "quixblat"]))
        return " ".join(words)

    kinds = [(source.random() < 1 / 30, source.random() < 1 / 2) for _ in range(1200)]
    model = toxicity.fit([text(*kind) for kind in kinds], [int(toxic) for _, toxic in kinds])
    score = toxicity._scorer(model)
    assert (score([text(True, True) for _ in range(40)]) >= 0.5).sum() >= 36
    assert (score([text(True, False) for _ in range(40)]) < 0.5).sum() >= 36


def test_toxicity_of_odd_rows(spark):
    odd = odd_table(spark)
    for model in (toxicity.fit([], []), toxicity.fit(["a b c"] * 9, [0] * 9), toxicity.fit(*zip(*labelled(40, 3), strict=True))):
        rows = toxicity.with_score(odd, model).collect()
        assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.fit_on_labels(odd, labels).weights[-1] == -30


def test_language_by_letters(spark):
    letters = {"aa": "aeioumn", "bb": "krtzgpo", "cc": "àéîõüñs"}

    def text(name, seed):
        source = random.Random(f"{name}{seed}")
        return " ".join("".join(source.choices(letters[name], k=5)) for _ in range(40))

    known = language.prototypes(*zip(*((text(n, k), n) for n in letters for k in range(20)), strict=True))
    names = list(letters) * 10
    rows = table(spark, [text(n, 100 + k) for k, n in enumerate(names)])
    got = {r.doc_id: r.lang_pred for r in language.with_language(rows, known).collect()}
    assert [got[k] for k in range(1, len(names) + 1)] == names
    odd = {r.doc_id: r for r in language.with_language(odd_table(spark).where("doc_id < 3 OR doc_id = 10"), known).collect()}
    assert all((r.lang_pred, r.score) == ("und", 0) for r in odd.values())
    assert {r.lang_pred for r in language.with_language(rows, {}).collect()} == {"und"}


def test_logs_that_begin_a_longer_one_go(spark):
    # Made-up chat turns.
    logs = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "a", 6: "x", 7: "xa", 8: "ba", 9: "b"}
    rows = [(k, 10 * i, "user", t) for k, log in logs.items() for i, t in enumerate(log)]
    rows += [rows[0], (None, 1, "user", "lost"), (20, 0, None, None), (20, 1, "user", "<|im_end|>"), (21, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.rendered(chat.maximal_conversations(turns)).collect()}
    assert sorted(got) == [2, 4, 7, 8, 20, 21]
    assert got[7].text == "<|im_start|>user\nx<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
    assert got[20].text.count("<|im_end|>") == 2
    assert chat.rendered(chat.maximal_conversations(turns.limit(0))).count() == 0


def test_help_desk_transcripts_match_a_plain_search(spark):
    for drop in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], drop)
        logs = {}
        for r in spark.read.parquet(f"{folder}/chats.parquet").collect():
            if None not in (r.turn, r.role, r.text):
                logs.setdefault(r.conv_id, set()).add((r.turn, r.role, r.text))
        whole = {}
        for conv in sorted(logs):
            whole.setdefault(tuple((role, text) for _, role, text in sorted(logs[conv])), conv)
        begun = {log[:k] for log in whole for k in range(1, len(log))}
        expected = {
            (conv, len(log), "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in log)) for log, conv in whole.items() if log not in begun
        }
        got = chat.help_desk_transcripts(spark, folder).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
