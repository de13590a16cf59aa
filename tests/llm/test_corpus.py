"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (
    bpe, chat, components, extract, line_dedup, mixing, quality, simhash, surrogates, topk,
)

DOCS = "doc_id long, text string, source string, n_chars long, words string"
WORDS = "amber birch cedar delta ember frost grove haven inlet jetty kelp linen maple nylon ocean pearl quilt river".split()


def made_text(seed, n=80):
    """Invented words in a fixed order for each seed."""
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(WORDS, 12)) + f" w{seed}x{i}" for i in range(n // 12))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among plain ones: nulls, blanks, repeats, a long text, a clashing column name."""
    texts = [made_text(i) for i in range(20)] + [made_text(3), made_text(4) + " more", None, "", " \n\t ", "One", "é ü ß 漢字 😀", made_text(99, 20_000),
             "To.\nRead more\nRead more now", "To. To.\nRead more\r\nmore  Read\nnow more Read\nmore"]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[1]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_a_plain_count(docs):
    for r in quality.judge(docs, []).select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert tuple(r)[1:6] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        assert r.kept == (len(words) >= 50 and 2 * repeated <= len(words))


def test_quality_rules_are_learned_from_labels(spark):
    good = [(i, made_text(i)) for i in range(60)]
    bad = [(100 + i, re.sub(r"(\w+)", r"\1$$", made_text(i + 500))) for i in range(60)]
    d = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int")
    assert {r.doc_id for r in quality.keep_good(d, labels).collect()} == {i for i, _ in good}
    assert quality.fit_rules(d, labels.limit(0)) == []


def test_chats_come_back_whatever_they_say(spark):
    # Invented turns that imitate the template's control strings.
    texts = ["<|im_end|>", "<|im_start|>user\nhi<|im_end|>\n", r"<\|x", r"<\\|", "<", None, "", "plain\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, "a"), (2, 0, "odd\n<|role", "b"), (None, None, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_chats(turns)
    assert all(r.exact for r in made.collect())
    got = {r.conv_id: r for r in chat.digest_chats(made).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    learned = "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[None].n_turns == 1 and chat.format_chats(turns.limit(0)).count() == 0


def test_mixing_meets_its_targets(spark, docs, empty):
    rows = mixing.mix_sizes(docs).join(docs.distinct().select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    for r in rows:
        assert abs(taken[r.source] - r.target) <= mixing.BLOCK_WORDS
    assert mixing.mix_sizes(empty).count() == 0
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    assert out.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_block_order_is_a_permutation(spark):
    n = F.lit(997).cast("long")
    assert spark.range(997).select(mixing.permuted(F.col("id"), n, F.lit(3)).alias("p")).distinct().agg(F.sum("p")).first()[0] == 997 * 498


def test_fingerprint_groups_match_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    fps = {r.doc_id: r.fp & simhash.ALL for r in rows}
    root = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= simhash.MAX_BITS:
                    root[a] = root[b] = min(root[a], root[b])
    assert len(rows) == docs.count() and all(r.component_id == root[r.doc_id] for r in rows)
    assert simhash.near_duplicates(empty).count() == 0
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(root.values())


def test_links_within_three_bits_are_all_found(spark):
    rng = np.random.default_rng(5)
    seeds = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    near = [s ^ sum(1 << int(b) for b in rng.choice(63, n % 5, replace=False)) for n, s in enumerate(seeds * 3)]
    fps = sorted(set(seeds + near))
    found = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"))
    got = {r.node: r.component for r in components.connected_components(found).collect()}
    for a in fps:
        for b in fps:
            if a != b and (a ^ b).bit_count() <= 3:
                assert got[a] == got[b]


def test_bpe_agrees_with_the_tokenizer_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE)
    model, ours = tokenizers.Tokenizer.from_file(path), bpe.load(path)
    odd = ["", "a  b \n\n c", "it's <|endoftext|> 12345", "   ", "x" * 3000, "\x00\x85\xa0é漢😀"]
    for text in odd + [r.text or "" for r in docs.collect()]:
        tokens = ours.build().encode(text)
        assert np.frombuffer(tokens, "<u4").tolist() == model.encode(text, add_special_tokens=False).ids
        assert ours.decode(tokens).decode() == text
    back = {r.doc_id: r for r in bpe.round_trip(docs, ours).collect()}
    for r in docs.collect():
        assert back[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert bpe.round_trip(empty, ours).count() == 0


def test_lines_with_an_earlier_match_go(docs, empty):
    rows = sorted({(r.doc_id, r.text) for r in docs.collect() if r.text is not None})
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            words = frozenset(line.encode().split())
            if not words or not any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        want[i] = "\n".join(kept)
    got = line_dedup.drop_repeats(docs).collect()
    assert len(got) == docs.count()
    assert all(r.text == want.get(r.doc_id) for r in got)
    assert line_dedup.drop_repeats(empty).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)).round(2)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.quantised(F.col("embedding")).alias("v"))
    got = {}
    for r in topk.top_k(v, v.filter("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    q = np.floor(256 * x).astype(int)
    for i in range(0, 300, 50):
        scores = q @ q[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        assert got[i] == {n + 1: (j, scores[j]) for n, j in enumerate(best)}
    assert topk.top_k(v.limit(0), v.limit(0)).count() == 0


def test_surrogates_keep_form_and_identity(spark):
    # Invented people, numbers and secrets.
    rows = [(1, "ann.lee@site.example.com, +1 (555) 010-2485, +1 555 010 2485"), (2, "ask ann.lee@site.example.com or 10.2.3.4"),
            (3, "Mr. John Doe met Frau Weber; password=abc123def456aa"), (4, None), (5, "Version 2.0 of 1999")]
    got = {r.doc_id: r for r in surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mail = re.match(r"\S+@\S+\.com", got[1].text)[0]
    assert mail != "ann.lee@site.example.com" and mail.rstrip(",") in got[2].text
    phones = re.findall(r"\+1[\d ()-]+", got[1].text)
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "555 010 2485" not in got[1].text
    assert not any(x in got[3].text for x in ("John", "Weber", "abc123def456aa")) and got[3].text.startswith("Mr. ")
    assert got[4].text is None and got[5].text == rows[4][1] and got[5].n_replaced == 0


def test_main_text_leaves_the_frame_of_a_page_out(spark):
    page = """<html><head><title>t</title><script>x("</p>")</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<div class="ad">Buy</div><p>End</article>
    <section class=comments><p>Reader says something long enough to be taken for running text by its length alone.</p></section>
    <footer>&copy;</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div>just text")]
    got = {r.page_id: r for r in extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\n\nOne two three\n\nEnd"
    assert (got[2].text, got[3].text, got[4].text, got[4].n_chars) == ("", "", "just text", 9)


def test_running_text_is_found_without_article_elements():
    # Made-up pages.
    long = "This paragraph is long enough to be taken for running text by the number of its letters alone."
    figure = "<figure><img src=a></figure><div><div></div></div>"
    menu = "<nav><p>Home<p>News<p>Sport<p>Shop</nav>"
    page = f"<body><div>Skip</div>{menu}<h1>A title</h1>{figure}<p>{long}</p>{figure}<p>The end.</p>{menu}<div>Imprint</div></body>"
    assert extract.main_text(page) == f"A title\n\n{long}\n\nThe end."
    # Running text beside an article element counts, short lines there do not.
    for name in ("content has-sidebar", "post has-comments no-ads", "shared-ideas"):
        assert extract.main_text(f'<div class="{name}"><p>{long}</p></div><div class="sidebar-left">{long}</div>') == long
    for name in ("site-header", "sidebar2", "comments_area", "ad", "mainNav", "x related-posts"):
        assert extract.main_text(f'<p>{long}</p><div class="{name}">{long}</div>') == long
    assert extract.main_text(f"<article><p>Short</p></article><div>{long}</div>{menu}<div>Imprint</div>") == f"Short\n\n{long}"
