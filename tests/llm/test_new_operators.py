"""Source divergence, conversation repair and toxicity. All texts and turns are made up for these tests."""

import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adwarehouse.llm import queries, toxicity
from adwarehouse.llm.conversation_repair import repair_conversations
from adwarehouse.llm.source_divergence import source_divergence
from adwarehouse.llm.vocabulary import Transducer


@pytest.fixture(autouse=True, scope="module")
def workers_find_the_library():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = f"{root}:{os.environ.get('PYTHONPATH', '')}"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def brute_divergence(rows, least, top):
    spread, held, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        spread.update({(lang, t) for t in terms})
        held[lang, source].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for (a, t), n in spread.items() if a == lang and n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(held[lang, s]) for s in names}
        all_of_them = shares(sum((held[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in names - {s})
            terms = sorted((all_of_them[t] - own[s][t], t.encode(), t) for t in kept if held[lang, s][t])
            found |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(pairs)}
            found |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(terms[:top]) if v < 0}
    return found


@pytest.mark.parametrize("per_pass", [1_000_000, 7])
def test_source_divergence_equals_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr("adwarehouse.llm.source_divergence.TERMS_PER_PASS", per_pass)
    draw = random.Random(4)
    words = ["Ähre", "ähre", "The", "the", "x1y", "don't", "ab", "abc", "b", "bc", "ça", "日本"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "de"]), draw.choice(["a", "b", "é"])) for _ in range(60)]
    rows += [rows[0], (None, None, None), ("the the", None, "a"), ("", "xx", "a"), ("12", "xx", "b"), ("the " * 5000, "en", "long")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string")
    found = [tuple(r) for r in source_divergence(docs, min_documents=5, top=3).collect()]
    assert set(found) == brute_divergence(rows, 5, 3) and len(set(found)) == len(found)
    assert source_divergence(docs.where("false")).count() == 0


def test_transducer_shares_endings():
    terms = sorted(f"{a}{b}ing" for a in "abcdefgh" for b in "xyz")
    built = Transducer.build([("en", t) for t in terms])
    assert built.n_terms == 24 and len(built.final) == 6


def cheapest(rows):
    """Cost, edits and repaired turns, by trying edits in the order of cost and then alphabet."""
    faults, seen = [], set()
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, at, out = heapq.heappop(heap)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(rows) and at in ("", "a"):
            return cost, audit, list(out), Counter(faults)
        needed = "a" if at == "u" else "u"
        name = {"a": "assistant", "u": "user"}[needed]
        heapq.heappush(heap, (cost + 2, audit + "I", i, needed, (*out, (name, ""))))
        if i < len(rows):
            (role, text), cut = rows[i], faults[i] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, at, out))
            if faults[i] in ("", "truncated"):
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, needed, (*out, (name, text))))
                if role[:1] == needed or (role[:1], at) == ("s", ""):
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[:1], (*out, (role, text))))


@pytest.mark.parametrize("per_chunk", [10_000, 3, 1])
def test_repairs_are_the_cheapest(spark, per_chunk):
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Hi.", "No end", " \t", None, "What?"]
    rows = [
        (conv, turn, draw.choice(roles), draw.choice([*texts, *(f"t{draw.randrange(99)}{e}" for e in (".", "!", ""))]))
        for conv in [*range(25), None] for turn in range(draw.choice([1, 2, 5, 9, 30]))
    ]
    given, found = defaultdict(list), {}
    for conv, _, role, text in rows:
        given[conv].append((role or "", text or ""))
    pieces = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), per_chunk).collect()
    for p in sorted(pieces, key=lambda p: p["chunk"]):
        cost, audit, turns, faults = found.get(p["conv_id"], (0, "", [], Counter()))
        counts = Counter({f: p[f] for f in ("blank", "duplicate", "truncated")})
        found[p["conv_id"]] = cost + p["cost"], audit + p["audit"], turns + [tuple(t) for t in p["repaired"]], faults + counts
    for conv, turns in given.items():
        *expected, faults = cheapest(turns)
        del faults[""]
        assert found[conv] == (*expected, faults)


def test_repair_report_of_turns_without_numbers_and_of_nothing(spark):
    rows = spark.createDataFrame([(1, None, "user", "A?"), (1, 3, "assistant", "B."), (1, 7, "user", "C?"), (1, 7, "user", "C?")], "conv_id long, turn long, role string, text string")
    (report,) = queries.repair_report(rows).collect()
    assert (report["gaps"], report["duplicate"], report["illegal"], report["cost"], report["audit"]) == (3, 1, 1, 5, "KKKDI")
    assert queries.repair_report(rows.where("false")).count() == 0


def test_toxic_texts_are_recognized(spark):
    draw = random.Random(1)

    def text(toxic, n=60):
        words = [f"w{draw.randrange(300)}" for _ in range(n)]
        for _ in range(2 * toxic):
            words[draw.randrange(n)] = "vilezu" + draw.choice(["ra", "to", "mi", "ka"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.train_on_labels(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert all(0 <= s <= 1 for s in toxicity.score_texts(network, ["", " ", "vilezuho"]))
    new = [text(i % 2) for i in range(100)] + [text(False, 5000) + " " + text(True), None, ""]
    scored = spark.createDataFrame(list(enumerate(new)), "i long, text string").select("i", toxicity.toxicity("text", spark.sparkContext.broadcast(network)).alias("p"))
    right = sum((r["p"] >= 0.5) == (r["i"] % 2 == 1 if r["i"] < 100 else r["i"] == 100) for r in scored.collect())
    assert right >= 97
    empty = toxicity.train_on_labels(docs.where("false"), docs.where("false"))
    assert toxicity.score_texts(empty, ["anything"])[0] < 0.5


def test_gradients_are_those_of_the_loss():
    import numpy as np

    network = toxicity.Network()
    network.parts = {k: v.astype(np.float64) for k, v in network.parts.items()}
    network.parts["attention"] += np.linspace(-1, 1, 2 * toxicity.HIDDEN)
    words = toxicity.Words(["some words of a text", "and another one " * 14])
    first, length, text = words.windows()
    aim, slopes = np.array([1.0, 0.0, 1.0])[: len(text)], {}
    network._step = lambda found, rate: slopes.update(found)
    network.learn(words, network._vectors(words), first, length, aim, 0.1)

    def loss():
        odds = network.score(words, first, length).astype(float)
        return np.mean(np.log1p(np.exp(odds)) - aim * odds)

    for name, at in [("inputs", (1, 3, 5)), ("states", (0, 2, 9)), ("attention", (4,)), ("output", (1,)), ("triples", (words.triples[2], 1)), ("words", (words.rows[1], 2))]:
        part = network.parts[name]
        part[at] += 1e-2
        above = loss()
        part[at] -= 2e-2
        below = loss()
        part[at] += 1e-2
        assert abs((above - below) / 2e-2 - slopes[name][at]) < 2e-4, name
