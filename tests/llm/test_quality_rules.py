import random
import re
from collections import Counter

import numpy as np

from feedcast.llm.quality_rules import jensen_shannon, language_references, quality_rules

COMMON = "the of and to in that is was for it".split()


def prose(rng, n):
    """Made-up prose: common words between rare ones."""
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else f"{rng.choice('bcdfg')}a{rng.choice('lmnrst')}o{rng.choice('xyz')}e"
                    for _ in range(n))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated))


def test_counts_match_brute_force_and_noise_is_rejected(spark):
    rng = random.Random(1)
    clean = [prose(rng, rng.randint(60, 300)) for _ in range(60)]
    shouted = " ".join(w.upper() + "!!" for w in prose(rng, 150).split())
    listed = " | ".join(f"{a}a{b}o" for a in "bcdfghjkmnpr" for b in "lmnrstvx")
    odd = [None, "", " \n ", "a b\na b\n\n\na b", "é€𝄞 ### x" * 30, "x " * 3000, "one\ntwo\none \none"]
    texts = [*clean, shouted, listed, *odd]
    docs = spark.createDataFrame([(i, t, "en" if i < 60 else None, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words int").repartition(3)
    rows = {r["doc_id"]: r for r in quality_rules(docs, language_references(docs)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(rows[i][n] for n in names) for i in range(len(texts))] == [expected(t) for t in texts]
    assert all(rows[i]["kept"] == (not rows[i]["base_failed"]) for i in range(60))
    assert not rows[60]["kept"] and not rows[60]["base_failed"]
    assert not rows[61]["kept"] and not rows[61]["base_failed"]
    assert all(rows[i]["base_failed"] for i in (62, 63, 64, 67))


def test_every_language_has_its_whole_reference(spark):
    # 260 made-up languages of 60 words each; the later ones have fewer texts.
    texts = [(i * 10 + j, " ".join(f"l{i}w{w}" for w in range(60) for _ in range(60 - w)), f"lang-{i}") for i in range(260) for j in range(2 + (i < 200))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    references = {r.lang: r for r in language_references(docs)}
    assert len(references) == 260
    assert all(r.words == [f"l{name[5:]}w{w}" for w in range(50)] for name, r in references.items())
    assert quality_rules(docs, [*references.values()]).where("word_distance > 0.01").count() == 0


def test_no_text_vouches_for_itself(spark):
    rng = random.Random(2)
    clean = [(i, prose(rng, 200), "en") for i in range(40)]
    # Made-up noise: under its own language, without one, and as English.
    junk = " | ".join(f"{a}a{b}o" for a in "bcdfghjkmnpr" for b in "lmnrstvx")
    noise = [(100, junk, "xx"), (101, junk, "en"), *((200 + i, junk, lang) for i, lang in enumerate([None, "", " "] * 17))]
    docs = spark.createDataFrame([*clean, *noise], "doc_id long, text string, lang string")
    references = language_references(docs)
    assert [r.lang for r in references] == ["en", "xx"]
    assert {r["doc_id"] for r in quality_rules(docs, references[:1]).where("kept").collect()} == set(range(40))
    alone = docs.where("doc_id < 101")
    assert {r["doc_id"] for r in quality_rules(alone, language_references(alone)).where("kept").collect()} == set(range(40))


def test_members_are_compared_with_the_rest_of_their_language(spark):
    rng = random.Random(3)
    texts = [(i, prose(rng, 80 + i), "en") for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    whole, = language_references(docs)
    for row in quality_rules(docs, [whole]).collect():
        others = " ".join(text for i, text, _ in texts if i != row["doc_id"]).split()
        own = texts[row["doc_id"]][1].split()
        share = lambda words: np.array([*(words.count(w) / len(words) for w in whole.words), sum(w not in whole.words for w in words) / len(words)])
        want = jensen_shannon(share(own)[None], share(others))[0]
        assert abs(row["word_distance"] - np.sqrt(max(0, want ** 2 - 51 / 8 * (1 / len(own) + 1 / len(others))))) < 1e-6


def test_references_do_not_depend_on_partitions(spark):
    # Each text has 400 words of its own nine times and, twice, one that all texts have.
    texts = [(i, " ".join([f"own{i}x{w}" for w in range(400)] * 9 + ["shared"] * 2), "en") for i in range(8)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    for parts in (1, 8):
        assert language_references(docs.repartition(parts))[0].words[0] == "shared"


def test_distance():
    p, q = np.array([[0.5, 0.5], [1.0, 0.0]]), np.array([0.0, 1.0])
    assert np.allclose(jensen_shannon(p, q)[1], 1)
    assert np.allclose(jensen_shannon(p, p[0])[0], 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules(docs, language_references(docs)).count() == 0
