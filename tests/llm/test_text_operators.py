"""Operators on single texts and pages, with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import identifiers, jobs, language, lines, pages, shards, tokens

SCHEMA = "doc_id long, text string, lang string, source string, score int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 1) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


TEXTS = ["", " ", "It's  two  gaps\n\n and\ttabs ", "naïve 中文 😀 1234567", "a" * 3000, "<|endoftext|> we'll", "\x1c x　y", None]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = docs(spark, [(i, t, None, None) for i, t in enumerate(TEXTS)])
    for row in tokens.tokenize(df, tokens.Vocabulary(spark, rank_file)).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids) // 4
        assert row.decoded == text
    vocabulary = tokens.Vocabulary(spark, rank_file)
    apart = df.select("text", tokens.encode_text(F.col("text"), vocabulary).alias("ids"))
    assert all(r.back == (r.text or "") for r in apart.withColumn("back", tokens.decode_tokens(F.col("ids"), vocabulary)).collect())


def test_decoder_waits_for_whole_characters():
    decoder = tokens.StreamDecoder({0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"a"})
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.feed([0]), decoder.finish()] == ["", "éa", "", "�"]


def test_language_of_held_out_and_odd_texts(spark):
    dutch = "de kat zit op het dak van ons huis en kijkt naar de vogels"
    english = "the cat sits on the roof of our house and watches the birds"
    learnt = docs(spark, [(1, dutch, "nl", "a"), (2, english, "en", "a"), (3, None, "nl", "a"), (4, "xyz", None, "a")])
    model = language.LanguageModel(learnt)
    asked = docs(spark, [(5, "The house of the birds!", None, None), (6, "vogels op het huis", None, None), (7, None, None, None), (8, "12 ?!", None, None)])
    found = {r.doc_id: r for r in language.with_language(asked, model).collect()}
    assert [found[i].lang_pred for i in (5, 6, 7, 8)] == ["en", "nl", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.LanguageModel(learnt.where("false"))
    assert {r.lang_pred for r in language.with_language(asked, nothing).collect()} == {"und"}


def test_a_language_with_long_texts_only_is_learnt(spark):
    rows = [(i, "the cat sat on the mat with some other cats", "en", None) for i in range(20)]
    rows += [(100 + i, "der Hund schläft unter dem großen Baum " * 600, "de", None) for i in range(20)]
    model = language.LanguageModel(docs(spark, rows))
    found = language.with_language(docs(spark, [(1, "unter dem Baum schläft der Hund", None, None)]), model).first()
    assert found.lang_pred == "de"


def test_phrases_are_the_longest_matches():
    words = {" banana ", " band ", " an "}
    automaton = language.SuffixAutomaton(words)
    for text in (" banand ", "xx", " anan ", "nab", "dba n"):
        left, count = text, 0
        while left:
            longest = max((n for n in range(1, len(left) + 1) if any(left[:n] in w for w in words)), default=1)
            left, count = left[longest:], count + 1
        assert automaton.phrases(text) == count, text


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>if (a < b) x = '</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Tea &amp; milk</h1><p>First <b>pour</b>ed\n\n tea.<br>Then milk.<p>Done.</article>"
        "<div class='comments'><p>I never drink tea after noon, but this sounds good to me.</p></div><footer>End</foot"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a>x</a></nav>"), (1, page)], "page_id long, html string")
    found = sorted((r.page_id, r.text) for r in pages.with_main_text(df).collect())
    text = "Tea & milk First poured tea. Then milk. Done."
    assert found == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]


LONG = "A long enough paragraph about the river and the people who live beside it, with several clauses and no links at all."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><p>{LONG}</p></article>", LONG),
        ("<article><p>Tea is nice.</p></article>", "Tea is nice."),
        (LONG, LONG),
        (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}</p><p>The end.</p></article>", f"Title {LONG} The end."),
        (f"<article><p>{LONG}</p><ul><li><a href=x>River maps</a></li><li>Boats</li></ul></article>", f"{LONG} River maps Boats"),
        (f'<div class="social-history"><p>{LONG}</p><p>It changed.</p><p>{LONG}</p></div>', f"{LONG} It changed. {LONG}"),
        (f'<article><p>{LONG}</p></article><div class="social-links"><p>Follow us on every network you like</p></div>', LONG),
        (f"<div><a href=/>Home</a></div><div><a href=/n>News</a></div><div><p>{LONG}</p><p>{LONG}</p></div><div><a href=/p>Privacy</a></div>", f"{LONG} {LONG}"),
    ],
    ids=["one paragraph", "few words", "plain text", "last paragraph", "linked item", "telling name", "share links", "unnamed menu"],
)
def test_pages_keep_all_of_their_article(block_tree, page, text):
    assert pages.page_text(page, block_tree) == text


@pytest.fixture(scope="module")
def block_tree(spark):
    return pages.train_tree(spark)


def plain_spans(text):
    """The fixed formats found with Python's own patterns."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in re.sub(r"\D", "", m.group())][::-1]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 14 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_formats_match_plain_patterns_and_contexts_add_identifiers(spark):
    texts = [
        "😀 write to a.b+c@mail.example.com. or x@y", "4111 1111-1111 1111 and 4111111111111112", "10.0.0.1.2 300.1.1.1",
        "call +1 (202) 555-0143 now", "1 " * 3000, None, "",
        *[f"my badge number {n} is old" for n in ("10.1.2.3", "10.1.2.4", "10.1.2.5", "10.1.2.6", "QX-77-B")],
    ]  # numbers and addresses are made up for the test
    df = docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in identifiers.find_identifiers(df, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 4] == plain_spans(text or "")
    assert [texts[11][s:e] for s, _, e in found[11]] == ["QX-77-B"]


def test_widespread_lines_go_and_copied_texts_stay(spark):
    own = "A long line that only this one text has, whatever the site"
    rows = [(i, f"{own} {i}\nSubscribe now\n", "en", f"s{i}") for i in range(12)]
    rows += [(50 + i, "Subscribe now", "en", f"s{i}") for i in range(3)] + [(90, None, None, None), (91, "", "en", "s1")]
    found = {r.doc_id: r for r in lines.remove_widespread_lines(docs(spark, rows)).collect()}
    assert found[3].text == f"{own} 3\n" and found[3].lines_removed == 1
    assert found[51].text == "Subscribe now" and found[90].text is None and found[91].text == ""
    few = lines.remove_widespread_lines(docs(spark, rows[:9])).collect()
    assert all(r.lines_removed == 0 for r in few)
    assert lines.remove_widespread_lines(docs(spark, [])).count() == 0


def test_boilerplate_goes_from_short_pages_and_copied_lines_stay(spark):
    footer = "Subscribe to our weekly newsletter and never miss a story"
    article = "\n".join(f"Sentence {i} of an article that many sites print" for i in range(5))
    rows = [(i, f"Own {i}\n{footer}", "en", f"s{i}") for i in range(12)]
    rows += [(100 + i, f"Site {i}\n{article}\nPage {i}", "en", f"s{i}") for i in range(12)]
    found = {r.doc_id: r for r in lines.remove_widespread_lines(docs(spark, rows)).collect()}
    assert all(found[i].text == f"Own {i}" and found[i].lines_removed == 1 for i in range(12))
    assert all(found[100 + i].text == rows[12 + i][1] and found[100 + i].lines_removed == 0 for i in range(12))


def test_shards_are_equal_and_mixed(spark):
    rows = [(i, str(i % 50), None, "big" if i % 4 else None) for i in range(1003)]
    df = docs(spark, rows)
    found = shards.interleave(df, F.col("source"), ["doc_id", "text"], 10).toPandas()
    assert sorted(found.doc_id) == list(range(1003))
    sizes = found.groupby("shard").size()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert found[found.source.isna()].groupby("shard").size().between(24, 27).all()
    assert shards.interleave(docs(spark, []), F.col("source"), ["doc_id"], 10).count() == 0
