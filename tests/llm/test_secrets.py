"""Secret scans on made-up credentials: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from bidscope.llm import secrets

HEX = "0123456789abcdef"


def finding(rng, i):
    """A made-up finding with its label; no string here is a real credential."""
    value = "".join(rng.choices(HEX, k=rng.choice([20, 32, 40])))
    digits = "".join(rng.choices("0123456789", k=16))
    text, secret = rng.choice([
        (f"password={value}", True), (f'the token = "{value}" is', True), (f"api_key: {value}", True),
        (f"commit {value}", False), (f"card {digits} of", False), (f"see files/report-version-{digits[:3]}.html", False)])
    return i, text, rng.choice(["src/app.py", "docs/readme.md", None]), secret


def test_held_out_findings(spark):
    rng = random.Random(2)
    schema = "doc_id long, text string, path string, secret boolean"
    model = secrets.train(spark.createDataFrame([finding(rng, i) for i in range(900)], schema))
    asked = [finding(rng, i) for i in range(300)]
    odd = [(900, None, None, None), (901, "", "", None), (902, "plainwordswithoutanynumber", "a", None), (903, "x " * 9000, "a", None)]
    rows = secrets.scan(spark.createDataFrame(asked + odd, schema), model).collect()
    assert len(rows) == 300 and all(len(r.value_sha256) == 64 for r in rows)
    assert sum(r.is_secret == asked[r.doc_id][3] for r in rows) >= 290
    assert secrets.scan(spark.createDataFrame([], schema), model).collect() == []


def test_every_long_string_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    one, two = "wJa1rXUtnFEMI/K7MDENG", "abcd1234abcd1234abcd"
    texts = [f"set AWS_SECRET_ACCESS_KEY={one} now", f'{{"aws_secret_access_key":"{two}","other_key_of_the_user":"{one}"}}']
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, path string")
    rows = sorted(secrets.candidates(docs).collect(), key=lambda r: (r.doc_id, r.before))
    assert [(r.doc_id, r.word, r.value) for r in rows] == [(0, 1, one), (1, 0, two), (1, 0, one)]
    assert rows[0].before == "set AWS_SECRET_ACCESS_KEY=" and rows[0].after == "now"
    assert rows[2].before.endswith('"other_key_of_the_user":"')


def test_named_values_of_any_length(spark):
    # Made-up credentials.
    named = {
        "password=Tr0ub4dor3x": ["Tr0ub4dor3x"], "the password is hunter2.": ["hunter2"], '{"token":"a,b","user":1}': ["a,b"],
        "secretAccessKey: abcdefghijKLMNOPqrst": ["abcdefghijKLMNOPqrst"], "?token=abc&user=x": ["abc"], "<password>a&b</password>": ["a&b"],
        "pass = word, monkey business": [], "passphrase = 'correct horse'": ["correct horse"], "password=secret=abc": ["secret=abc", "abc"],
        "auth=Tr0ub4dor3x": ["Tr0ub4dor3x"], "curl -u admin:Tr0ub4dor3x host": ["Tr0ub4dor3x"], "Authorization: Bearer abcdefghijklmnopqrstuvwxyz": ["abcdefghijklmnopqrstuvwxyz", "Bearer"]}
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(named)], "doc_id long, text string, path string")
    got = [[] for _ in named]
    for r in sorted(secrets.candidates(docs).collect(), key=lambda r: -len(r.value)):
        got[r.doc_id].append(r.value)
    assert got == list(named.values())


def test_short_passwords_are_told_from_prose(spark):
    rng = random.Random(3)

    def made(i):
        """A made-up short password, or prose with the same words."""
        word = "".join(rng.choices("abcdefghijklmnop", k=6))
        text, secret = rng.choice([(f"password={word.title()}{i % 100}", True), (f"the password to {word}", False), (f"key {word} here", False)])
        return i, text, None, secret

    schema = "doc_id long, text string, path string, secret boolean"
    model = secrets.train(spark.createDataFrame([made(i) for i in range(400)], schema))
    asked = [made(i) for i in range(100)]
    rows = secrets.scan(spark.createDataFrame(asked, schema), model).collect()
    assert {r.doc_id for r in rows} == set(range(100))
    assert sum(r.is_secret == asked[r.doc_id][3] for r in rows) >= 95


def test_nothing_learned(spark):
    schema = "doc_id long, text string, path string, secret boolean"
    model = secrets.train(spark.createDataFrame([(1, None, None, None), (2, "password=made1up", None, None)], schema))
    rows = secrets.scan(spark.createDataFrame([(1, "password=made1up", None, None), (2, None, None, None)], schema), model).collect()
    assert [(r.doc_id, r.probability, r.is_secret) for r in rows] == [(1, 1.0, True)]
