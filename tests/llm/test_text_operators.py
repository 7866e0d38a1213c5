"""The text operators against brute-force versions, on small odd rows made up for these tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adwarehouse.llm import quality, secrets, sharding, tokens
from adwarehouse.llm.chat import format_conversations, parse_turns, read_back
from adwarehouse.llm.decontamination import drop_contaminated, find_benchmark_passages
from adwarehouse.llm.mixing import mix_sources, plan_mixture
from adwarehouse.llm.near_duplicates import components, drop_duplicates, duplicate_groups, linked_parts, shingle_hashes
from adwarehouse.llm.personal_data import KINDS, find_personal_data, labelled_candidates, train_span_model
from adwarehouse.llm.urls import judge_urls

DOCS = "doc_id long, text string, source string, size string, document string"


@pytest.fixture(autouse=True, scope="module")
def workers_find_the_library():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = f"{root}:{os.environ.get('PYTHONPATH', '')}"


def documents(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, (sources or [None])[i % len(sources or [None])], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n_words, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n_words))


# Near duplicates


def near_texts():
    base = prose(1, 120).split()
    edited = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 30, 60, 90)]
    drifting = [" ".join(base[i : i + 100]) for i in range(0, 21, 4)]
    common = prose(2, 30)
    sharing = [f"{prose(10 + i, 60)} {common}" for i in range(30)]
    return [*drifting, " ".join(base), *edited, edited[0].upper(), *sharing, None, "", " \n", "one two", "One  two", "one", prose(3, 3000)]


def brute_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_all_pairs(spark):
    texts = near_texts()
    docs = documents(spark, texts)
    expected = brute_groups(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicate_groups(docs).collect()}
    assert found == expected
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in expected.values()}
    assert duplicate_groups(docs.where("false")).count() == 0
    nameless = docs.where("doc_id in (0, 11)").withColumn("doc_id", F.lit(None).cast("long"))
    again = drop_duplicates(docs.union(docs.where("doc_id < 20")).union(nameless)).collect()
    assert sorted(r["doc_id"] for r in again if r["doc_id"] is not None) == sorted({g for _, g in expected.values()})
    assert sum(r["doc_id"] is None for r in again) == 2


def test_groups_larger_than_one_task_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("adwarehouse.llm.near_duplicates.ROWS_AT_ONCE", 4)
    texts = near_texts()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicate_groups(documents(spark, texts)).collect()}
    assert found == brute_groups(texts)


def test_links_and_long_chains(spark):
    sets = [shingle_hashes(t) for t in ("a b c d e f", "a b c d e f", "x y z")]
    assert linked_parts(np.array([5, 3, 9]), sets).tolist() == [3, 3, 9]
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert {(r["node"], r["component"]) for r in components(chain).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (100, 90)}


# Benchmark passages


def test_benchmark_passages_equal_all_windows(spark):
    item, short = prose(5, 25), "Only Four Words here"
    texts = [
        f"{prose(6, 20)} {item} {prose(7, 5)}", " ".join(item.split()[3:14]).upper(), " ".join(item.split()[:9]),
        "x only, four words; HERE only four words here", f"{item} {item}", prose(8, 50), None, "", "!!",
    ]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "?"), (1, item), (10, short)], "item_id int, text string")

    def words(text):
        return re.findall("[a-z0-9]+", (text or "").lower())

    windows = {(tuple(words(item)[i : i + 10]), 1) for i in range(16)} | {(tuple(words(short)), 2), (tuple(words(short)), 10)}
    for most in (100_000, 5, 0):  # all windows broadcast, some, and none
        found = {r["doc_id"]: r for r in find_benchmark_passages(docs, bench, broadcast_windows=most).collect()}
        for i, text in enumerate(texts):
            own = words(text)
            hits = {(s, s + len(w), item_id) for w, item_id in windows for s in range(len(own)) if tuple(own[s : s + len(w)]) == w}
            assert found[i]["n_words"] == len(own)
            assert [tuple(s) for s in found[i]["spans"]] == sorted({h[:2] for h in hits})
            assert set(found[i]["items"]) == {h[2] for h in hits}
    assert {r["doc_id"] for r in drop_contaminated(docs, bench).collect()} == {2, 5, 6, 7, 8}
    assert drop_contaminated(docs, bench.where("false")).count() == len(texts)
    unnamed = spark.createDataFrame([(None, item)], bench.schema)
    assert {r["doc_id"] for r in drop_contaminated(docs, unnamed).collect()} == {2, 3, 5, 6, 7, 8}


# Mixing


def test_mixture_reaches_its_targets(spark):
    docs = documents(spark, [*(prose(i, 40) for i in range(900)), None, ""], ["a", "b", None])
    plan = plan_mixture(docs).cache()
    sources = {r["document"]["source"]: r for r in plan.collect()}
    total = 900 * 40
    # Weights 5, 2, 1: "a" fills up at twice its size, and the others share the rest two to one.
    assert sources["a"]["target"] == 24000 and sources["b"]["target"] == pytest.approx(20000) and sources[None]["target"] == pytest.approx(10000)
    taken = {r["s"]: r["t"] for r in plan.groupBy(F.col("document.source").alias("s")).agg(F.sum(F.expr("copies * size")).alias("t")).collect()}
    assert all(abs(taken[s] - r["target"]) < 0.02 * r["target"] for s, r in sources.items()) and sum(taken.values()) < 2 * total
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert mix_sources(docs.where("false")).count() == 0 and mix_sources(docs.where("text is null")).count() == 0


def test_small_sources_come_near_their_targets(spark):
    docs = documents(spark, [prose(i, 20 + 7 * (i % 30)) for i in range(120)], ["a", "b", "c", None])
    plan = plan_mixture(docs).groupBy("document.source", "target").agg(F.sum(F.expr("copies * size")).alias("taken"))
    assert all(abs(r["taken"] - r["target"]) < 0.03 * r["target"] for r in plan.collect())


# Quality


def test_repeated_words_and_lines():
    assert quality.repeated_words("a b c x a b c".split()) == 6
    assert quality.repeated_words("a a a a".split()) == 4 and quality.repeated_words(["a"]) == 0
    text = "Good line here.\nHome | News | Sport | Login\nGood line here.\n\n*** $$$ ### &&&"
    n_words, _, n_symbols, n_dup, _, removed, _, rest = quality.inspect(text)
    assert (n_words, n_symbols, n_dup, removed, rest) == (17, 15, 1, 3, "Good line here.\n")


def test_quality_keeps_prose_and_drops_junk(spark):
    clean = "\n".join(f"{prose(i, 15)}." for i in range(6))
    menu = "Home | News | Sport | Login"
    docs = documents(spark, [clean, f"{clean}\n{menu}", "\n".join(f"{menu} | {prose(i, 9)}" for i in range(20)), None, "", "short", "a b " * 200])
    kept = {r["doc_id"]: r["text"] for r in quality.clean_documents(docs).collect()}
    assert kept == {0: clean, 1: clean}
    assert quality.judge_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("letters, end", [("कखगघचजटड", "।"), ("কখগঘচজটড", "।"), ("ابتجحدرس", "۔"), ("ابتجحدرس", "؟"), ("աբգդեզէը", "։")])
def test_sentences_end_in_other_scripts(letters, end):
    draw = random.Random(4)  # made-up words of each script
    lines = [" ".join("".join(draw.choices(letters, k=5)) for _ in range(15)) + end for _ in range(6)]
    assert [quality.failed_rule(line) for line in lines] == [None] * 6
    assert quality.failed_rule(lines[0].rstrip(end)) == "punctuation"


# Personal data


def test_span_model_on_unseen_examples_and_texts(spark):
    model = train_span_model(labelled_candidates(spark))
    unseen = model.select(labelled_candidates(spark, rows=1000, seed=99)).cache()
    right, chosen, personal = (unseen.where(c).count() for c in ("selected and label = 1", "selected", "label = 1"))
    assert right >= 0.95 * chosen and right >= 0.7 * personal
    texts = [
        "mail é a.b@mail.example.com_x@y.zz now", "ip 1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111-1111 1111, 4111111111111112",
        "+1 (375) 555-4393 or +12", "Version 2.0 of 1999-2004", "5" * 5000 + " " + "a" * 50000 + "@", None, "",
        "write to info [at] example.org please", "Write to info(at)example.com please",
    ]
    found = {r["doc_id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in find_personal_data(documents(spark, texts), model).collect()}
    assert found[0] == [("email", 7, 27), ("email", 27, 34)]
    assert found[1][:2] == [("ip", 3, 10), ("ip", 11, 18)] and ("card", 5, 24) in found[2] and found[3][0] == ("phone", 0, 17)
    assert found[4] == found[5] == found[6] == found[7] == []
    assert found[8] == [("address", 9, 30)] and found[9] == [("address", 9, 28)]
    repeated = documents(spark, ["mail a@b.org or call +1 (375) 555-4393"])
    spans = find_personal_data(repeated.union(repeated), model).first()["spans"]
    assert [(KINDS[s["kind"]], s["start"], s["end"]) for s in spans] == [("email", 5, 12), ("phone", 21, 38)]


def test_long_numbers_need_their_check_digit(spark):
    # The numbers are made up for this test.
    model = train_span_model(labelled_candidates(spark))
    texts = ["the entry 4000123412341237 was there", "the entry 4000 1234 1234 1237 was", "both 4111111111111111 4111111111111111 here"]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in find_personal_data(documents(spark, texts), model).collect()}
    assert found == {0: [], 1: [], 2: [(5, 21), (22, 38)]}


# Secrets (all made up)


def test_secrets_by_format_and_by_guesses(spark):
    texts = [
        'x token = "0641917ea4e9feb9cda8" y', "AKIAABCDEFGHIJKLMN", "PassWord: short1", "pwd: x9$kQ!2vLpZ7", "pwd: password1",
        "the password is lovely", None, "",
    ]
    found = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in documents(spark, texts).select("doc_id", secrets.secret_spans("text").alias("s")).collect()}
    assert found == {
        0: [("assign", 2, 31), ("hex", 11, 31)], 1: [("access", 0, 18)], 2: [], 3: [("guess", 5, 17)], 4: [], 5: [], 6: [], 7: [],
    }
    spans = documents(spark, texts).select("doc_id", "text", secrets.secret_spans("text").alias("s")).cache()
    assert spans.select(secrets.redact("text", "s")).collect()[0][0] == 'x [secret]" y'
    assert secrets.guess_cost("aaaaaaaaaa") < secrets.guess_cost("qwerty2024") < secrets.guess_cost("x9$kQ!2vLp")


def test_credential_words_inside_longer_names():
    # Names and values are made up for this test.
    for name in ("DB_PASSWORD=", "client_secret: ", "secret_key = '", '"access_token": "', "PGPASSWORD=", "dbPass=", "API_KEY_2=", "Authorization: Bearer "):
        for value in ("Tr0ub4dor&3", "q7Zx2pL9", "x9$kQ!2vLp"):
            at = len(name)
            assert secrets.find_secrets(f"{name}{value}") == [("guess", at, at + len(value))], (name, value)
    for text in ("Author: J.R.Q.Vexler-42", "the compass is x9$kQ!2vLp", "passengers: x9$kQ!2vLp", "token" * 50_000):
        assert secrets.find_secrets(text) == []


def test_prose_behind_credential_words_is_no_secret(spark):
    # The last two texts hold secrets made up for this test.
    texts = [
        "The case is closed, and sensitive people like well known, state-of-the-art and user friendly things; this one is defined.",
        "Defined by the user.", "the password is case-sensitive", "the secret is well-known.", "our login is state-of-the-art",
        "auth: user-defined", "the password is kXqzWplm-RtYvbn", "secret: well-x9$kQ!2v",
    ]
    docs = documents(spark, texts)
    ranks = secrets.word_ranks(docs)
    assert {"sensitive", "well", "state-of-the-art", "art", "password"} <= set(ranks) and not {"kxqzwplm", "case-sensitive"} & set(ranks)
    assert len(secrets.word_ranks(docs, size=1)) <= len(secrets.COMMON_WORDS) + 1
    spans = secrets.secret_spans("text", spark.sparkContext.broadcast(ranks))
    found = {r["doc_id"]: [s["kind"] for s in r["s"]] for r in docs.select("doc_id", spans.alias("s")).collect()}
    assert found == {i: ["guess"] if i > 5 else [] for i in range(8)}


def test_letters_alone_can_be_a_secret():
    # Values are made up for this test.
    assert secrets.find_secrets("password: kXqzWplmRt") == [("guess", 10, 20)]
    assert secrets.find_secrets("login: xkqzwplmrtvb") == [("guess", 7, 19)]
    for text in ("password: Dragonfly", "the password is required", "PASSWORD: SUNSHINE"):
        assert secrets.find_secrets(text) == []


# Token files


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer definitions")
def test_token_files_round_trip(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "IDS_PER_CHUNK", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(1, 70), None, "", "Ünï\u00a0cödé e\u0301 it's <|endoftext|>x", "a\x1fb\tc", prose(2, 3), "Σας ΣΑΣ", "A <|ENDOFTEXT|> b<|endoftext|><|endoftext|> B"]
    docs = documents(spark, texts)
    tokens.write_tokens(docs.union(docs.where("doc_id = 3")), f"{scratch}/t", path, end_id=2)
    found = sorted(tokens.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [0, 1, 2, 3, 3, 4, 5, 6, 7]
    plain, start = Tokenizer.from_file(path), 0
    for row in found:
        ids = [*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    data = np.arange(1000, dtype="<u4").tobytes()
    assert tokens.unpack(tokens.pack(data, per_block=64)) == data and tokens.unpack([]) == b""


# Chat (made-up turns)


def test_chat_reads_back_exactly(spark):
    marks = ["### ", "</turn>", "\\b", "\\", "a </turn>\n### user: b", "#", "<", "plain", "", None, "\\### Assistant: </turn> ok"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate((r, t) for t in marks for r in ("user", "assistant", "odd: ### role", None))]
    rows += [(2, None, "assistant", "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y"), (None, 1, "user", "z")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).cache()
    assert formatted.where("not round_trips").count() == 0 and formatted.count() == 3
    parsed = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", parse_turns(F.col("formatted")).alias("t")).collect()}
    assert parsed[1] == [(r or "", t or "") for conv, _, r, t in rows if conv == 1]
    assert {r["conv_id"]: r["loss_chars"] for r in read_back(formatted).collect()} == {1: sum(len(t or "") for t in marks), 2: 3, None: 0}


# Shards


def test_shards_are_level_and_whole(spark, scratch):
    texts = [prose(i, 5 + i % 90) for i in range(600)] + [None, "", "é" * 500]
    sharding.write_shards(sharding.place_documents(documents(spark, texts), shards=4, blocks_per_shard=32), f"{scratch}/s")
    stored = spark.read.parquet(f"{scratch}/s").cache()
    assert sorted((r["document"]["doc_id"], r["document"]["text"]) for r in stored.collect()) == list(enumerate(texts))
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for r in stored.collect():
        sizes[r["shard"]] += len((r["document"]["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) and all(sorted(s) == list(range(len(s))) for s in slots)
    moved = sharding.move_blocks(spark, f"{scratch}/s", {0: 5})
    assert {r["shard"] for r in moved.collect()} == {1, 2, 3, 5} and moved.count() == len(texts)


def test_stored_shards_are_levelled_by_rewriting_those_that_give(spark, scratch):
    texts = [prose(i, 5 + i % 90) for i in range(900)] + [None, ""]
    placed = sharding.place_documents(documents(spark, texts), shards=4, level=False)
    sharding.write_shards(placed.where("shard < 3").union(placed.where("shard = 3").selectExpr("document", "5", "slot")), f"{scratch}/s")
    for shards in (4, 3, 8):
        rows = sharding.reshard(spark, f"{scratch}/s", shards, blocks_per_shard=64).withColumn("file", F.input_file_name()).collect()
        assert sorted((r["document"]["doc_id"], r["document"]["text"]) for r in rows) == list(enumerate(texts))
        sizes, slots = [0] * shards, [[] for _ in range(shards)]
        for r in rows:
            sizes[r["shard"]] += len((r["document"]["text"] or "").encode()) + 1
            slots[r["shard"]].append(r["slot"])
        assert max(sizes) - min(sizes) < 0.02 * sum(sizes) and all(sorted(s) == list(range(len(s))) for s in slots)
        if shards == 3:  # only shard 5 gives
            assert all(any(f"{scratch}/s/shard={s}/" in r["file"] for r in rows) for s in range(3))
    merged = sharding.move_blocks(spark, f"{scratch}/s", {0: 1}).where("shard = 1").collect()
    assert sorted(r["slot"] for r in merged) == list(range(len(merged)))


def test_no_documents_give_no_shards(spark, scratch):
    placed = sharding.place_documents(documents(spark, ["x"]).where("false"), shards=4, level=False)
    sharding.write_shards(placed, f"{scratch}/s")
    assert sharding.reshard(spark, f"{scratch}/s", 4, schema=placed.schema).count() == 0


def test_cheapest_flow_prefers_cheap_arcs():
    arcs = [(0, 1, 5, 0), (0, 2, 5, 0), (1, 3, 4, 1), (1, 4, 9, 3), (2, 3, 9, 1), (3, 5, 6, 0), (4, 5, 9, 0)]
    flow = sharding.cheapest_flow(arcs, 0, 5)
    assert flow == [5, 5, 1, 4, 5, 6, 4]


def test_transfers_move_only_surplus():
    blocks = {b: (b % 2, 10 if b % 2 else 30) for b in range(20)}
    moves = sharding.plan_transfers(blocks, [200.0, 200.0])
    assert {m.old for m in moves} == {0} and abs(sum(m.size for m in moves) - 100) <= 15


# URLs


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow")], "host string, path string, verdict string")
    urls = ["http://b.A.org/xy?q", "http://a.org", "http://ba.org/x", "a.org/x", None, "x://a.org/x#://org/", "http://org./"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("b.a.org", "/xy", "a.org/x", "block"), 1: ("a.org", "", None, "allow"), 2: ("ba.org", "/x", "org/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("a.org", "/x", "a.org/x", "block"), 6: ("org.", "/", None, "allow"),
    }
