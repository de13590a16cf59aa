"""The shingle join, phrase mining and whitening on small made-up rows, against
plain Python and numpy."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm import phrases, shingle_join, whitening

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def edited(rng, words, times):
    out = list(words)
    for _ in range(times):
        at = rng.integers(len(out))
        out[at:at + 1] = [[], ["new"], [out[at], "more"]][rng.integers(3)]
        out = out or ["last"]
    return out


@pytest.fixture(scope="module")
def near_copies():
    """Groups of texts that differ in a few words, of one to two hundred words."""
    rng, rows = np.random.default_rng(5), []
    for size in [1, 2, 4, 9, 12, 20, 22, 35, 60, 200] * 3:
        base = [f"W{i}" for i in rng.integers(0, 40, size)]
        rows += [(len(rows) + i, "  ".join(edited(rng, base, rng.choice([0, 0, 1, 2, 3, 6])))) for i in range(rng.choice([1, 3, 9]))]
    return rows + [(900, None), (901, ""), (902, " \n\t"), rows[0], (903, "é 漢字 😀"), (904, "É 漢字 😀"), (None, rows[5][1])]


def linked_by_brute_force(rows, n, percent):
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
        sets.append({tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
        if root == before:
            break
    ids = {r: min((d for (d, _), x in zip(rows, root) if x == r and d is not None), default=None) for r in root}
    return sorted(((d, len(s), ids[r]) for (d, _), s, r in zip(rows, sets, root)), key=str)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (1, 60)])
def test_linked_documents_match_brute_force(spark, near_copies, n, percent):
    docs = spark.createDataFrame([(*r, 1) for r in near_copies], "doc_id long, text string, size int").repartition(3)
    got = sorted((tuple(r) for r in shingle_join.link_documents(docs, n, percent).collect()), key=str)
    assert got == linked_by_brute_force(near_copies, n, percent)


def test_large_groups_meet_in_blocks(spark, near_copies, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP", 2)
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    got = sorted((tuple(r) for r in shingle_join.link_documents(docs, 3, 80).collect()), key=str)
    assert got == linked_by_brute_force(near_copies, 3, 80)


def test_segments_are_chosen_by_cost():
    # The first segment meets many sets; the second may differ in one shingle instead.
    assert list(shingle_join.choose_segments(np.array([90.0, 0, 3]), np.array([95.0, 1]), 3)) == [0, 2, 1]


def test_no_documents_give_no_links(spark):
    assert shingle_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def phrases_by_brute_force(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = set()
    for lang in n:
        rows = []
        for p, a in found.items():
            inside = [b for q, b in found.items() if len(q) > len(p) and q[0] == p[0] and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q)))]
            if p[0] == lang and not any(100 * b >= 80 * a for b in inside):
                score, k = min((2000000 * a // (f[p[:k + 1]] + f[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1))
                rows.append((-score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(lang, *p[k + 1:])]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return out


def test_phrases_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["Red", "fox", "runs", "far", "a", "b", "é"]
    say = lambda: " ".join(rng.choice(words, rng.integers(0, 9))) + rng.choice([" ", ". ", "\n", ",", " red fox runs far "])
    rows = [("".join(say() for _ in range(12)), [None, "en", "und", "de"][i % 4]) for i in range(60)] + [(None, "en"), ("", "xx"), ("..,", None), ("far " * 5000, "en")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, word int").repartition(4)
    got = [tuple(r) for r in phrases.mine_phrases(docs, 12, 40).collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == phrases_by_brute_force(rows, 12, 40)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), [5, 5 + 1e-9, 5 - 1e-9, 1, 1, 1, 0.5, 0], [3e5, 3e5 + 1e-2, 1, 1, 0], [0, 0, 0], [7]])
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    a = (turn * np.array(values)) @ turn.T
    e, x = whitening.eigen((a + a.T) / 2)
    size = max(values) or 1
    assert np.abs(a @ x - x * e).max() < 1e-13 * size and np.abs(x.T @ x - np.eye(len(values))).max() < 1e-13
    assert np.abs(e - np.sort(values)[::-1]).max() < 1e-13 * size


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(size=6) * [5, 3, 2, 1, 1, 0.1]).astype(np.float32).tolist()) for i in range(80)]
    good += [(80, good[0][1]), good[1], (81, [0.0] * 6)]
    odd = [(90, None), (91, [1.0, None] + [0.0] * 4), (92, [math.nan] + [0.0] * 5), (93, [math.inf] + [0.0] * 5), (94, [1.0]), (95, [1e30] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in good + odd], "vec_id long, embedding array<float>, x int")
    got = whitening.whiten(table).toPandas()
    got["copy"] = got.groupby(["vec_id", "component"]).cumcount()
    got = got.sort_values(["vec_id", "copy", "component"])
    x = np.array([[math.floor(256 * c) for c in v] for _, v in sorted(good)])
    fit = np.unique(x, axis=0)
    assert len(got) == 4 * len(good) and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    e, u = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(-1, 4)) - np.abs(want)).max() < 1e-9
    assert got.deviation.tolist() == np.repeat(((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(got.explained[:4], e[::-1][:4] / e.sum())
    assert whitening.whiten(table.limit(0)).count() == 0
    same = whitening.whiten(table.filter("vec_id in (0, 80)")).collect()
    assert len(same) == 8 and all(r.whitened is None for r in same)
