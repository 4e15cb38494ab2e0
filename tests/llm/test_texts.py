"""Operators on the words and lines of documents, against plain Python versions of their rules."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import credentials, decontamination, licenses, lines, quality, tokens


def slow_contamination(text, items):
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    said, hit, found = split(text), set(), set()
    for item, wanted in items:
        wanted = split(wanted)
        size = min(13, len(wanted))
        for s in range(len(wanted) - size + 1) if size else []:
            for i in range(len(said) - size + 1):
                if said[i:i + size] == wanted[s:s + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(said), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(said)


@pytest.mark.parametrize("few", [decontamination.BROADCAST_WORDS, 0])
def test_contamination_equals_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", few)
    rng = random.Random(1)
    say = lambda n, k=12: [rng.choice(["the", "Of", "and", "É1", *[f"w{i}" for i in range(k)]])
                           for _ in range(n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([1, 2, 12, 13, 14, 20, 40, 40, 0])]
    items += [(9, None), (10, items[5][1]), (5, items[5][1]), (11, "The the THE")]
    texts = [None, "", "...", "the", "the-the,the"]
    for _ in range(60):
        words = say(rng.choice([5, 60, 300]))
        passage = rng.choice(items)[1] or ""
        taken = passage.split()[rng.randrange(3):]
        words[rng.randrange(len(words)):0] = taken
        at = rng.randrange(len(words))
        texts.append(rng.choice([" ", "\n", "--"]).join(words[:at] + taken + words[at:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.mark_contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == {
        i: slow_contamination(t, items) for i, t in enumerate(texts)}
    assert any(r["contaminated"] for r in found)


@pytest.mark.parametrize("few", [decontamination.BROADCAST_WORDS, 0])
def test_contamination_of_rows_without_a_key_and_of_repeated_ones(spark, monkeypatch, few):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", few)
    rows = [(None, "alpha beta", 2, 2, ["1"]), (1, "x Alpha, beta", 3, 2, ["1"]), (2, None, 0, 0, []),
            (2, "", 0, 0, []), (3, "beta", 1, 1, [])] * 2
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta"), (None, "beta"), (2, None)], "item_id long, text string")
    found = decontamination.mark_contaminated(docs, items).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(rows, key=str)


def test_texts_are_not_shuffled_for_a_caller_who_drops_them(spark):
    docs = spark.createDataFrame([(1, "alpha beta")], "doc_id long, text string")
    found = decontamination.mark_contaminated(docs, docs, item="doc_id").select("doc_id", "n_words", "n_hit")
    assert found.collect() == [(1, 2, 2)]
    join = found._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    sent = join.children().head().schema().simpleString()
    assert "n_words" in sent and "text" not in sent


def slow_lines(docs):
    """Texts without later repeats of three lines that hold a word, or of fewer with over 50 words."""
    seen, result = set(), {}
    for key, text in sorted(docs.items()):
        said = text.split("\n")
        filled = [i for i, line in enumerate(said) if line.split()]
        gone = set()
        for i in range(len(filled)):
            for size in (1, 2, 3):
                window = tuple(said[j] for j in filled[i:i + size])
                if len(window) < size or size < 3 and len(" ".join(window).split()) <= 50:
                    continue
                if window in seen:
                    gone.update(filled[i:i + size])
                seen.add(window)
        result[key] = "\n".join(line for i, line in enumerate(said) if i not in gone)
    return result


def test_line_removal_equals_brute_force(spark):
    rng = random.Random(2)
    docs = {i: "\n".join(rng.choice(["", " ", "one", "two", "three", "four five", f"own {i}",
                                     "fifty " * 50, "half " * 25, "more " * 26, " fifty-one\t" * 51, f"{i % 9} " * 99])
                         for _ in range(rng.choice([1, 2, 3, 9, 30]))) for i in range(60)}
    docs |= {60: docs[10], 61: docs[11] + "\n\nnew\nlines\nhere\n", 62: "a\na\na\na\na\na"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lines.remove_repeated_lines(frame).collect()}
    assert {i: r["text"] for i, r in found.items()} == slow_lines(docs)
    assert all(docs[i].count("\n") + 1 - r["n_removed_lines"] == (r["text"].count("\n") + 1
               if r["text"] or r["n_removed_lines"] <= docs[i].count("\n") else 0)
               for i, r in found.items())
    before = {line for t in docs.values() for line in t.split("\n")}
    assert before - {""} <= {line for r in found.values() for line in r["text"].split("\n")}


def test_long_passage_of_two_lines_is_removed(spark):
    first, second = "left " * 26, "right " * 25
    docs = {1: f"{first}\n\n{second}", 2: f"{first}\n{second}", 3: f"own\n{first}\n{second}\nend",
            4: f"{first}\nshort", 5: f"{first}\nshort"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(frame).collect()}
    assert found == docs | {2: "", 3: "own\nend"}


# Made-up credentials for the test.
KEY = "AKIA" + "Q7" * 8
SECRETS = ["password = hunter2hunter2", f"x {KEY} y {KEY}", "ff" * 16 + "g", "password=abc token=longer-value",
           'API_KEY: "s3cr3t/value+=="', "é𝒳 secret:abcdefgh, Token=\n", "AKIASHORT" + "AKIA" + "B" * 9,
           "password=secret: abcdefghij", "deadbeef" * 5 + "DEADBEEF", "paſsword=abcdefgh", "", None,
           "owner-specific-Value-00017", "everyone-has-Value-00018 one"]


def slow_secrets(text):
    kinds = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
             ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, good) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_brute_force_and_owners_decide(spark):
    texts = SECRETS + ["everyone-has-Value-00018 two"]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r["doc_id"]: r["secrets"] for r in credentials.find_secrets(docs).collect()}
    assert {i: [(s["kind"], s["start"], s["end"]) for s in v if s["kind"] != "token"]
            for i, v in found.items()} == {i: slow_secrets(t) for i, t in enumerate(texts)}
    others = {i for i, v in found.items() if any(s["kind"] == "token" for s in v)}
    assert SECRETS.index("owner-specific-Value-00017") in others
    assert not others & {len(texts) - 1, len(texts) - 2}


def test_base64_secrets_are_found_whole(spark):
    # Made-up keys for the test.
    key, common = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "Ab3+" * 9 + "Cd=="
    texts = [f"aws_secret_access_key = {key}.", f"one {common}", f"two {common}",
             "https://a.org/Some/Long/Path/2020/With/Parts/And/More/Of/Them"]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["secrets"]]
             for r in credentials.find_secrets(docs).collect()}
    assert found == {0: [("base64", key)], 1: [], 2: [], 3: []}


def test_long_runs_are_found_wherever_they_start(spark):
    # Made-up keys of the least length, and one that is too short.
    before = ["", " ", "é", "𝒳", "\n", ".", "+", "x+y/", "https://a.org/b/", "token "]
    rows = [(i, f"{b}live-key-Value-{i:05}", "a", len(b)) for i, b in enumerate(before)]
    rows += [(90, "live-key-Value-0090", "a", None), (91, None, "a", None), (None, "", None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    found = [(r["doc_id"], [(s["kind"], s["start"], s["end"], s["documents"]) for s in r["secrets"]])
             for r in credentials.find_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted([(i, [] if start is None else [("token", start, start + 20, 1)])
                                             for i, _, _, start in rows], key=str)


def test_a_text_is_searched_once_for_the_matches_of_a_pattern(spark):
    texts = spark.createDataFrame([], "text string")
    found = texts.select(credentials.all_matches(F.col("text")).alias("found"))
    searched = found._jdf.queryExecution().analyzed().toString()
    assert searched.count("regexp_extract_all(") == len(credentials.PATTERNS)
    assert searched.count(credentials.LONG_RUN) == 1


def test_key_in_many_documents_of_one_owner_is_an_example(spark):
    # Made-up keys for the test.
    texts = [f"manual {i} example-key-Value-00019" for i in range(30)] + ["copied live-key-Value-000020"] * 30
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r["doc_id"]: [s["documents"] for s in r["secrets"]] for r in credentials.find_secrets(docs).collect()}
    assert found == {i: [] if i < 30 else [1] for i in range(60)}


def test_token_counts_equal_the_library(spark, mid_dir):
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(file):
        pytest.skip("no tokenizer file")
    odd = ["a<|endoftext|>b", "<|EndOfText|>", "İstanbul ΣΑΣ", "don't we'll 12½ ²", "\x1c\x85 x y", "é 日本語", "\0"]
    texts = [r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()] + odd
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, file).collect()}
    library = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert found == {i: len(e) for i, e in enumerate(library)}


def test_license_notices(spark):
    filler = " ".join(f"filler{i}" for i in range(200))
    gpl = licenses.TEMPLATES["GPL-3.0"][1]
    texts = ["Released under the MIT License.", f"{filler}\n{gpl.upper()}, or later\n{filler}",
             f"{filler} licensed under the -- Apache license version 2.0 {filler} licensed under cc by nc 4.0",
             "The MIT license was released under pressure", filler, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["licenses"] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()] == [
        ["MIT"], ["GPL-3.0"], ["Apache-2.0", "CC-BY-NC-4.0"], [], [], [], []]


def test_closest_license_is_reported(spark):
    gnu = "This work is licensed under the GNU General Public License"
    cases = [(f"{gnu}, version 2", ["GPL-2.0"]), (f"{gnu}, version 3", ["GPL-3.0"]), (f"{gnu}.", ["GPL"]),
             (f"{gnu}, version 2. {gnu}, version 3.", ["GPL-2.0", "GPL-3.0"])]
    cases += [(t, [name]) for name, several in licenses.TEMPLATES.items() for t in several]
    texts = [(n, before + t + " and more words after it" * 9, names) for n in range(12)
             for before in ["".join(f"w{i} " for i in range(n))] for t, names in cases]
    docs = spark.createDataFrame(texts, "n long, text string, right array<string>").repartition(8)
    assert [r for r in licenses.find_licenses(docs).collect() if r["licenses"] != r["right"]] == []


def test_licenses_equal_a_search_without_bands(spark):
    """Made-up templates, some as long as whole license texts, more or less complete in made-up documents."""
    rng = random.Random(8)
    templates = {f"L{n:03}": [" ".join(f"t{n}w{i}" for i in range(rng.choice([3, 9, 40, 900])))] for n in range(300)}
    texts = []
    for _ in range(120):
        parts = []
        for name in rng.sample(sorted(templates), 3):
            said = templates[name][0].split()
            for _ in range(rng.choice([0, 0, 1, 2, len(said) // 40])):
                said[rng.randrange(len(said))] = "changed"
            parts += [*said, *[f"filler{rng.random()}" for _ in range(rng.randrange(60))]]
        texts.append(" ".join(parts))

    def runs(text):
        said = text.split()
        return [tuple(said[i:i + 5]) for i in range(max(len(said) - 4, 1))]

    own = {name: set(runs(several[0])) for name, several in templates.items()}
    expected = []
    for text in texts:
        h = runs(text)
        expected.append([name for name, t in own.items() if any(
            len(t & set(h[i:i + 2 * len(t)])) >= 0.8 * len(t) for i in range(0, len(h), len(t)))])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, templates).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == expected and 100 < sum(map(len, expected)) < 360


def slow_measures(text):
    said = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(said[i:i + 3]) for i in range(len(said) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    rows = text.split("\n")
    return (len(said), sum(map(len, said)), len(re.findall(r"[#*$%&|<>]", text)), len(
        [i for i, r in enumerate(rows) if re.search(r"[^\x20\x09-\x0D]", r) and r in rows[:i]]), len(repeated))


def test_quality_measures_equal_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "c\n", "é ", "# ", " ", "\x1c", "x|y\t", "\n", " \n", "𝒳 "])
                       for _ in range(rng.randrange(60)))
        assert quality.measure(text)[:5] == slow_measures(text)


def test_quality_agrees_with_labels(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir.replace('sf0.01', 'sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir.replace('sf0.01', 'sf0.1')}/labels.parquet")
    right = (quality.assess(docs).join(labels, "doc_id").where("not base_failed")
             .agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0])
    assert right > 0.98


def test_a_text_full_of_hashes_is_searched_in_one_go(spark):
    """Made-up hashes; the time must not grow with the square of their number."""
    hashes = [f"{i:040x}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, " ".join(hashes), "a"), (2, "é token=12345678 " + hashes[7], "b")],
                                 "doc_id long, text string, source string")
    found = {r["doc_id"]: r["secrets"] for r in credentials.find_secrets(docs).collect()}
    assert [(s["start"], s["end"], s["kind"]) for s in found[1]] == [(41 * i, 41 * i + 40, "hex") for i in range(60_000)]
    assert [(s["start"], s["end"], s["kind"], s["owners"]) for s in found[2]] == [
        (2, 16, "assign", 1), (17, 57, "hex", 2)]
