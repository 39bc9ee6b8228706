"""Trained operators on held-out rows, and surrogates by their promises. All texts, people and credentials are made up."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
from shelfwise.llm.quality import train_quality
from shelfwise.llm.secrets import find_candidates, find_secrets, train_secret_filter
from shelfwise.llm.surrogates import GIVEN, Surrogates, find_entities, replace_personal_data

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


LANGUAGES = [("an", "the", "or", "in", "re", "st"), ("eau", "que", "le", "oi", "ch", "ment")]


def sentence(rng, n=40, parts=("an", "the", "or", "in", "re", "st")):
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n))


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    good = [sentence(rng) for _ in range(300)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in sentence(rng).split()) for _ in range(300)]
    rows = [(i, t, i % 2, "x") for i, t in enumerate(t for pair in zip(bad, good) for t in pair)] + [(900, None, None, "x"), (901, "", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").repartition(3)
    model = train_quality(docs, docs.where("doc_id % 7 <> 0"))
    scored = model.score(docs).collect()
    held = [r for r in scored if r.doc_id % 7 == 0 and r.doc_id < 900]
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score > 0.5) == r.quality for r in held) >= 0.95 * len(held)
    assert {r.score for r in train_quality(docs, docs.limit(0)).score(docs).collect()} == {0.5}


def test_secrets_are_told_from_lookalikes(spark):
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    labelled = [(digest(i), f'set the {"token" if i % 2 else "commit"} = "', '" here', "src/app", i % 2) for i in range(400)]
    labelled += [(None, "x", "y", "z", 1), ("abc", None, None, None, None)]
    model = train_secret_filter(spark.createDataFrame(labelled, "value string, before string, after string, path string, label int"))
    texts = [f'use the token = "{digest(-1)}" now', f'use the commit = "{digest(-2)}" now', None, "", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_secrets(docs, model).collect()}
    assert [len(found[i].secrets) for i in range(5)] == [1, 0, 0, 0, 0] and found[1].n_candidates == 1
    assert texts[0][found[0].secrets[0].start:found[0].secrets[0].end] == digest(-1)


def test_surrogates_keep_type_gender_script_and_identity(spark):
    texts = ["Mrs Anna Weber wrote to anna.weber@mail.example and +1 (017) 555-7713.", "Ask Anna Weber or Иван Петров at 10.0.0.7.",
             "Pay 4111 1111 1111 1111.", None, "", "nobody here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, b"key").collect()}
    kinds = [[e.type for e in got[i].entities] for i in range(6)]
    assert kinds == [["name", "email", "phone"], ["name", "name", "ip"], ["account"], [], [], []]
    assert got[0].entities[0].surrogate.split()[-1] == got[1].entities[0].surrogate.split()[-1] != "Weber"
    assert re.fullmatch(r"[А-Яа-яё]+ [А-Яа-яё]+", got[1].entities[1].surrogate)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0].entities[2].surrogate)
    assert [got[i].text for i in (3, 4, 5)] == texts[3:] and "555-7713" not in got[0].text


def test_surrogates_stay_distinct_where_there_is_little_room(spark):
    names = [f"Mr B{a}{b}" for a in "aeiou" for b in "bcdfghjklm"]
    docs = spark.createDataFrame([(i, n + " came") for i, n in enumerate(names)], "doc_id long, text string")
    new = [r.entities[0].surrogate for r in replace_personal_data(docs, b"key").collect()]
    assert len(set(new)) == len(names) and not {*new} & {n[3:] for n in names}
    surrogates = Surrogates(b"key")
    assert len({surrogates.characters(f"{i:03}", "n") for i in range(1000)}) == 1000
    assert [k for *_, k in find_entities("1.2.3.4 and a@b.de")] == ["ip", "email"]


def test_surrogates_exist_in_every_script_and_in_full_formats(spark):
    # Made-up names: scripts of many kinds, and every surname that a capital and a vowel can form.
    names = ["李明", "محمد", "דוד", "ひかり", "김철수", "Ññ"] + [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    docs = spark.createDataFrame([(i, f"Dr {n} came") for i, n in enumerate(names)], "doc_id long, text string")
    rows = sorted(replace_personal_data(docs, b"key").collect())
    new = [r.entities[0].surrogate for r in rows]
    assert len(set(new)) == len(names) and not {*new} & {*names}
    script = lambda word: {unicodedata.name(c).split()[0] for c in word}
    assert [script(n) for n in new] == [script(n) for n in names]


def test_later_mentions_of_a_person_get_the_matching_surrogate(spark):
    # Made-up people.
    texts = ["Dr Anna Smith came. Smith said so, and Anna left. SMITH!", "My name is Zebulon Pike. Pike it is.",
             "Write to orla.quill@mail.example: Orla Quill knows.", "Dr J. Smith and Joshua B. Krone met Krone's son.", "Dr 李明 came. 李明说"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in sorted(replace_personal_data(docs, b"key").collect())]
    given, last = re.match(r"Dr (\S+) (\S+) came", got[0]).groups()
    assert got[0] == f"Dr {given} {last} came. {last} said so, and {given} left. {last.upper()}!"
    assert got[3].split(" and ")[0].split()[-1] == last
    assert not re.search("Anna|Smith|SMITH|Zebulon|Pike|Orla|Quill|Joshua|Krone|李明", " ".join(got))
    assert len({n for names in GIVEN.values() for n in names}) == sum(map(len, GIVEN.values()))


def test_short_passwords_and_keys_without_digits_are_found(spark):
    # Made-up credentials.
    rng = random.Random(3)
    password = lambda: "".join(rng.choices("abcdefgh", k=4)) + "!" + "".join(rng.choices("RSTUV@#59", k=5))
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=20))
    labelled = [(make(), f'the {name} = "', '" here', "src", 1) for _ in range(150) for make, name in ((password, "password"), (key, "key"))]
    labelled += [(sentence(rng, 1) + "ed", f"the {name}: ", " here", "src", 0) for _ in range(150) for name in ("password", "key")]
    model = train_secret_filter(spark.createDataFrame(labelled, "value string, before string, after string, path string, label int"))
    secrets = [password(), key()]
    texts = [f'the password = "{secrets[0]}" here', f'the key = "{secrets[1]}" here', "the password: anthered here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(find_secrets(docs, model).collect())
    assert [[r.text[x.start:x.end] for x in r.secrets] for r in got] == [[secrets[0]], [secrets[1]], []]
    for text, value in (("DB_PASSWORD=hunter2!", "hunter2!"), ('{"api_key": "a b#c"}', "a b#c"), ("my password is Tr0ub4dor.", "Tr0ub4dor")):
        assert [text[a:b] for a, b in find_candidates(text)] == [value]
