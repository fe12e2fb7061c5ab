"""Operators on document texts against brute-force versions, on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from jobloom.llm import (boilerplate, contamination, language, passages, personal, queries,
                         simhash)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _fingerprint(text):
    words = _words("".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    rows = [(900, None), (901, ""), (None, "only one without a number")]
    for _ in range(100):
        words = [f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 1, 2, 5, 60]))]
        for copy in ("ÄX", "y"):
            if words:
                words[rng.randrange(len(words))] = copy
            rows.append((len(rows), rng.choice(["\n", "  "]).join(words)))
    rows.append(rows[5])
    prints = [_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None),
                    default=None) for g in group}
    want = [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)]
    docs = _docs(spark, rows).withColumn("component_id", F.lit("clash"))
    got = [tuple(r) for r in simhash.group_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.group_near_duplicates(docs.limit(0)).isEmpty()


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    rng = random.Random(2)
    prints = {sum(1 << b for b in rng.sample(range(20), 2)) for _ in range(120)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 1)
    chains = {p: p for p in prints}

    def top(p):
        return p if chains[p] == p else top(chains[p])

    for a, b in links.collect():
        assert (a ^ b).bit_count() <= 1
        chains[top(a)] = top(b)
    assert all(top(a) == top(b) for a in prints for b in prints if (a ^ b).bit_count() <= 1)


def test_repeated_passages(spark):
    rng, window = random.Random(3), 12
    sources = [[f"w{rng.randrange(9)}" for _ in range(400)] for _ in range(4)]
    rows = [(500, "a " * 300), (501, "a " * 200), (502, None), (503, "")]
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            start = rng.randrange(300)
            words += rng.choice(sources)[start:start + rng.randrange(5, 100)] + [f"u{i}"]
        rows.append((rng.choice([i, i, i, 7, None]), " ".join(words)))
    rows += rows[4:7]
    place = lambda i: float("inf") if i is None else i
    first = defaultdict(lambda: float("inf"))
    for i, text in rows:
        words = _words(text)
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first[key], place(i))
    want = []
    for i, text in rows:
        words = _words(text)
        drop = {j for at in range(len(words) - window + 1)
                if first[tuple(words[at:at + window])] < place(i) for j in range(at, at + window)}
        want.append((i, len(words), len(drop),
                     " ".join(w for j, w in enumerate(words) if j not in drop)))
    docs = _docs(spark, rows).withColumn("row", F.lit(1))
    got = [(r[0], r[1], r[2], bytes(r[3]).decode())
           for r in passages.remove_repeated_passages(docs, window=window).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert passages.remove_repeated_passages(docs.limit(0)).isEmpty()


def test_boilerplate_lines(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["A", "B", "C", "", f"D{i}"]) for _ in range(5)),
             rng.choice([f"s{rng.randrange(12)}", None])) for i in range(80)]
    rows += [(1, None, "x"), (2, "", "x"), rows[0]]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site:
                sites[line].add(site)
    wide = {line for line, on in sites.items() if len(on) >= 10}
    assert wide
    want = [(i, t and "\n".join(x for x in t.split("\n") if x not in wide)) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = boilerplate.remove_boilerplate_lines(docs.withColumn("dropped", F.lit(1)))
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


def _plain_patterns(text):
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([ -]?[0-9])+", 16, 19),
                                       ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or personal.passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_usual_forms_equal_plain_patterns():
    rng = random.Random(5)
    for letters, longest in (("ab@@..-_+12 5é()", 40), ("0011234567 -", 60)):
        for _ in range(5000):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(longest)))
            assert personal.pattern_spans(text) == _plain_patterns(text), text


def test_personal_data_in_other_forms(spark):
    # All names, addresses and numbers are made up for the test.
    rng = random.Random(6)
    rows = [(i, f"please write to {rng.choice('abcd')}{i}.lee@mail{i % 9}.example.com or call "
                f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} today"
             if i % 2 else f"server 10.0.{i % 250}.7 was down, version 2.0 is up") for i in range(300)]
    hidden = "contact ann.lee at example dot com now"
    rows += [(900, hidden), (901, None), (902, ""), (903, "on 2024-01-15 we met 300 people")]
    found = {r["doc_id"]: r for r in personal.find_personal_data(_docs(spark, rows)).collect()}
    text = dict(rows)
    for i, row in found.items():
        assert [tuple(s) for s in row["usual"]] == personal.pattern_spans(text[i] or "")
        assert {tuple(s) for s in row["usual"]} <= {tuple(s) for s in row["spans"]}
    assert [hidden[s["start"]:s["end"]] for s in found[900]["spans"]] == ["ann.lee at example dot com"]
    assert not found[901]["spans"] and not found[902]["spans"] and not found[903]["spans"]


def test_every_rewritten_form_is_found(spark):
    # All addresses and numbers are made up for the test.
    usual = {"email": "ann.lee@example.org", "ip": "10.0.20.7", "card": "4111 1111 1111 1111",
             "phone": "+1 (555) 010-9999"}
    forms = [(kind, form) for kind, value in usual.items() for form in personal.rewritten(kind, value)]
    forms += [("email", "ann (at) example.org"), ("email", "ann at example[.]org")]
    for kind, form in forms:
        text = f"so {form} it is"
        assert personal.reads_as(form) == kind, form
        assert any(a <= 3 and b >= 3 + len(form) for a, b in personal.stretches(text)), form
    rows = [(i, f"please write to {'abcd'[i % 4]}{i}.lee@mail{i % 9}.example.com today")
            for i in range(200)]
    hidden = [form for kind, form in forms if kind == "email"]
    rows += [(900 + i, f"please write to {form} today") for i, form in enumerate(hidden)]
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(_docs(spark, rows)).collect()}
    for i, form in enumerate(hidden):
        assert [tuple(s) for s in found[900 + i]] == [("email", 16, 16 + len(form))], form


def test_long_addresses_are_found_whole(spark):
    # A made-up address with a very long name, written in another way.
    name = ".".join(["someone"] * 13)
    texts = [f"write to {name}[at]example.org now", "x" * 5000 + "7" * 5000 + " end", f"{name}(at)example.org"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, f"mail person{i}@example.com or call +44 20 7946 {i:04}") for i in range(40)]
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal_data(_docs(spark, rows)).collect()}
    assert [(s["start"], s["end"]) for s in found[0]] == [(9, 9 + len(name) + 15)]
    assert [s["start"] for s in found[2]] == [0]


def test_personal_data_report(spark, tmp_path):
    # All addresses and numbers are made up for the test.
    rows = [(1, "é a.b@mail.example.org and c@d.example, 10.0.0.1"), (2, None), (3, ""),
            (4, "card 4111 1111 1111 1111, call +1 555 010 9999"), (None, "x@y.example")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, text in rows:
        spans = _plain_patterns(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want.append((i, *(sum(s[0] == k for s in spans) for k in personal.KINDS),
                     hashlib.sha256(listed.encode()).hexdigest()))
    got = [tuple(r)[:6] for r in queries.personal_data(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _least_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_benchmark_leaks(spark):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcde ") for _ in range(n)).strip()
    items = [(i, text(rng.randrange(20, 90))) for i in range(25)] + [(98, None), (99, "")]
    rows = [(0, None), (1, "")]
    for i in range(2, 150):
        part = list(items[rng.randrange(25)][1])
        for _ in range(rng.randrange(9)):
            part[rng.randrange(len(part))] = rng.choice(["x", "", "yy"])
        rows.append((i, f"{text(60)} {''.join(part).upper()}\n{text(60)}"))
    want = set()
    for i, body in rows:
        for item, content in items:
            if content and body:
                content = contamination.normal(content)
                edits = _least_edits(content, contamination.normal(body))
                if edits <= int(0.08 * len(content)):
                    want.add((i, item, edits))
    tables = _docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    assert want and {tuple(r) for r in contamination.find_contamination(*tables).collect()} == want
    kept = {r["doc_id"] for r in contamination.drop_contaminated(*tables).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _, _ in want}


def test_languages_of_held_out_documents(spark):
    words = {"en": "the and of with that from this have which their would about",
             "de": "der und nicht eine werden auch nach über zwischen durch können sich",
             "fr": "les des une dans pour avec être cette leurs après même où"}
    rng = random.Random(8)
    prose = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    rows = [(i, prose(lang, rng.randrange(5, 80)), lang, f"{lang}.example", 0)
            for i, lang in enumerate(rng.choices(list(words), k=400))]
    model = language.train_text_model(spark.createDataFrame(rows[:200], DOCS), "text", "lang")
    odd = [(900, None, "en", None, 0), (901, "123 456", None, "en.example", 0)]
    found = {r["key"]: r for r in language.identify_language(
        spark.createDataFrame(rows[200:] + odd, DOCS), model, "doc_id", host=F.col("source")).collect()}
    assert len(found) == 202 and not found[900]["accepted"] and not found[901]["accepted"]
    assert sum(found[i]["language"] == lang for i, _, lang, _, _ in rows[200:]) >= 196
    kept = language.keep_known_languages(spark.createDataFrame(rows + odd, DOCS))
    assert kept.count() >= 398 and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_rare_languages_are_kept(spark):
    # Made-up languages, each with its own letters: one common, 80 rare.
    rng = random.Random(9)
    letters = {f"l{n:02}": [chr(0x4E00 + 40 * n + i) for i in range(12)] for n in range(81)}
    prose = lambda lang: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(30))
    langs = ["l00"] * 9000 + [lang for lang in letters if lang != "l00" for _ in range(3)]
    rows = [(i, prose(lang), lang, "one.example", 0) for i, lang in enumerate(langs)]
    rows += [(i, "the same text", "copied", "one.example", 0) for i in range(10000, 19000)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.train_text_model(docs, "text", "lang")
    assert model[0] == ["copied", *letters]
    found = language.identify_language(docs, model, "doc_id", declared=F.col("lang"))
    wrong = found.join(docs, F.col("key") == F.col("doc_id")).where(
        ~F.col("language").eqNullSafe(F.col("lang")))
    assert wrong.isEmpty() and language.keep_known_languages(docs).count() == len(rows)
