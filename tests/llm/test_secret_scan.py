"""Tests for secret scanning. All credentials here are fake test data and grant no access."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from duebook.llm import jobs
from duebook.llm.secret_examples import generate_seed_findings
from duebook.llm.secret_scan import (
    REDACTION,
    SecretForest,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
    extract_secret_candidates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(seed, length, alphabet=MIXED):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_fake_secrets(seed):
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(seed, 300)}\n-----END RSA PRIVATE KEY-----"
    return [
        ("DB_PASSWORD={} ", random_string(seed, 11)),
        ("password={}. ", random_string(seed, 18, HEX)),
        ("auth_token: '{}'", random_string(seed, 48, HEX)),
        (
            "{} ",
            "AKIA" + random_string(seed, 16, string.ascii_uppercase + string.digits),
        ),
        ("({})", "ghp_" + random_string(seed, 36)),
        ("mysql://root:{}@host.test/db", random_string(seed, 13)),
        ("\n{}\n", pem),
    ]


def make_secret_lookalikes(seed):
    return [
        f"fixed in {random_string(seed, 40, HEX)}",
        f"md5={random_string(seed, 32, HEX)}",
        f"order {random_string(seed, 17, string.digits)}",
        "api_key = 'YOUR_SECRET_KEY'",
        "password: <your-password>",
        "AbstractSingletonProxyFactoryBean",
        f"Remark: {prose(seed, 1)}{prose(seed + 1, 1)}ly",
    ]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_seed_findings(spark))


def test_forest_distinguishes_unseen_secrets_from_lookalikes(spark, forest):
    cases = [
        (f"{prose(n, 9)} {template}", value)
        for n in range(40)
        for template, value in make_fake_secrets(n)
    ]
    negatives = [
        f"{prose(n, 9)} {text} {prose(n, 5)}"
        for n in range(40)
        for text in make_secret_lookalikes(n)
    ]
    docs = documents(
        spark, [template.format(value) for template, value in cases] + negatives
    )
    rows = scan_secrets(docs, forest).orderBy("doc_id").collect()
    detected = [
        row.redacted == template.format(REDACTION)
        for row, (template, _) in zip(rows, cases)
    ]
    assert sum(detected) >= 0.98 * len(cases)
    assert sum(row.n_candidates for row in rows[len(cases) :]) >= 0.95 * len(negatives)
    assert sum(row.n_secrets for row in rows[len(cases) :]) <= 0.02 * len(negatives)


def test_detects_secrets_after_long_key_names_and_inside_other_values(spark, forest):
    templates = [
        "DATABASE_PASSWORD={} ",
        "export PAYMENT_WEBHOOK_SECRET={}\n",
        '{{"oauthClientSecret":"{}"}}',
        "Note: password={} ",
        "DATABASE_URL=postgres://app:{}@db.test/main",
        "link: https://api.test/v1?access_token={}&page=2",
        "'password' => '{}',",
        "password:\t{}\n",
        "password =      {}\n",
    ]
    cases = [
        (template, random_string(n, 24, HEX))
        for n in range(5)
        for template in templates
    ]
    armour = "PGP PRIVATE KEY BLOCK-----"
    cases.append(
        ("{}", f"-----BEGIN {armour}\n\n{random_string(0, 200)}\n-----END {armour}")
    )
    negatives = [
        f"SOURCE_COMMIT_CHECKSUM={random_string(0, 40, HEX)}",
        "DATABASE_PASSWORD=${DB_PASSWORD}",
        "set DATABASE_PASSWORD and AWS_SECRET_ACCESS_KEY first",
        "token_url: https://login.test/oauth2/token",
        "PASSWORD_RESET_TIMEOUT=259200",
        "PASSWORD_HASH_ALGORITHM=bcrypt",
    ]
    docs = documents(
        spark, [template.format(value) for template, value in cases] + negatives
    )
    redacted = [
        row.text for row in redact_secrets(docs, forest).orderBy("doc_id").collect()
    ]
    assert redacted == [template.format(REDACTION) for template, _ in cases] + negatives


def test_fully_redacts_credential_values_of_any_length_and_character_set(spark, forest):
    cases = [
        ('password="{}"', "Xk9fj2Lq&88zzTT"),
        ('DB_PASSWORD="{}"', "Xk9;fj&2Lq,88zz"),
        ("DB_PASSWORD={}\n", "Xk9;fj&2Lq,88zz"),
        ("password={}", "a9$Zq"),
        ("pwd: {}, then log in", "7Qx"),
        ("<password>{}</password>", "Xk9fj2Lq88zz"),
        ('<db:password plain="1">\n  {}\n</db:password>', "Xk9fj2Lq88zz"),
        ("login --password {} --verbose", "Xk9fj2Lq88zz"),
        ("login --db-password '{}'", "Xk9f j2Lq"),
        ('password = "{}"', "correct horse battery staple"),
        ('{{"password": "{}", "user": "me"}}', "Xk9\\\"fj2'Lq88"),
        ("settings['password'] = `{}`", "Xk9fj2Lq88zz"),
        ("Server=db;Password={};User Id=me", "Xk9fj2Lq88zz"),
        ('password="{}"', "swordfish"),
        ('{{\\"password\\":\\"{}\\"}}', "Xk9fj2Lq88zz"),
        ("password = b'{}'", "Xk9fj2Lq88zz"),
        ('password = """{}"""', "Xk9fj2Lq88zz"),
        ("redis://:{}@localhost", "s3cr3t99xy"),
        ("ftp://me:{}@files.test/", "q@7:Z"),
    ]
    negatives = [
        *(
            "password=true",
            "password: null",
            "def login(password: str):",
            'password = ""',
        ),
        *('password: "Enter your password"', '<entry key="colour">', "<key>name</key>"),
        *(
            "max_tokens=256",
            "password=$DB_PASS",
            "login --password --verbose",
            "the key: it works",
        ),
        "http://host.test:8080/?to=me@mail.test",
    ]
    docs = documents(
        spark, [template.format(value) for template, value in cases] + negatives
    )
    redacted = [
        row.text for row in redact_secrets(docs, forest).orderBy("doc_id").collect()
    ]
    assert redacted == [template.format(REDACTION) for template, _ in cases] + negatives


def test_fully_redacts_passwords_in_commands_sql_code_and_prose(spark, forest):
    templates = [
        *(
            "mysql -u root -p{} shop",
            "sshpass -p {} ssh me@host",
            "docker login -u me -p {}",
        ),
        *("password:\n  {}\n", '"password":\n  "{}"', "password: |\n  {}\n"),
        *(
            "machine ftp.test login me password {}",
            "ENV DB_PASSWORD {}\n",
            "requirepass {}\n",
        ),
        *("CREATE USER me IDENTIFIED BY '{}';", "ALTER ROLE me WITH PASSWORD '{}';"),
        *(
            'setPassword("{}")',
            "define('DB_PASSWORD', '{}');",
            'getenv("DB_PASSWORD", "{}")',
        ),
        *("my password is {} for now", 'password: str = "{}"', "api_key_prod={}"),
        *('<add key="password" value="{}"/>', "- name: DB_PASSWORD\n  value: {}\n"),
    ]
    values = [
        f"{random_string(n, 5)}{'7&7'[n % 3]}{random_string(n + 9, 6)}4"
        for n in range(6)
    ]
    cases = [(template, value) for template in templates for value in values]
    cases += [
        ("IDENTIFIED BY '{}';", "swordfish"),
        ('let pwd: string = "{}";', "a b Xk9fj2"),
    ]
    negatives = [
        *(
            "mkdir -p build/output2",
            "ssh -p 2222 me@host",
            "docker run -u me -p 8080:80 web",
        ),
        *(
            "mysql -u root -p shop",
            "sort -u names -print",
            "password:\n  type: string\n",
        ),
        *(
            "the password is required",
            "my password isn't short",
            "a password manager helps",
        ),
        *("the password is SHA-256 hashed", "Password Reset Guide", "password 3 times"),
        *('["password", "username"]', 'getToken("identifier")', 'get("password", "")'),
        *(
            "identified by DNA tests",
            "identified by McDonald (2019)",
            "the password is $DB_PASS",
        ),
    ]
    docs = documents(
        spark, [template.format(value) for template, value in cases] + negatives
    )
    redacted = [
        row.text for row in redact_secrets(docs, forest).orderBy("doc_id").collect()
    ]
    expected = [template.format(REDACTION) for template, _ in cases] + negatives
    assert [
        text
        for text, expected_text in zip(redacted, expected, strict=True)
        if text != expected_text
    ] == []


def test_fully_redacts_secrets_with_brackets_quotes_and_markup(spark, forest):
    cases = [
        *(
            ("password={}\n", value)
            for value in ("Xk9(fj2Lq88)", "Xk9fj2Lq88)", "Xk9'#fj2Lq88")
        ),
        *(("connect(password={})", value) for value in ("Xk9fj2Lq88zz", "Xk9[fj2Lq8]")),
        *(
            ('password="{}"', value)
            for value in ("abc://Xk9fj2Lq", "key:Xk9fj2", "monkey=Xk9fj2")
        ),
        ("password='{}'", "Xk9''fj2Lq88"),
        ("https://{}@git.test/a.git", "ghp_" + random_string(0, 36)),
        ("<password><![CDATA[{}]]></password>", "Xk9<fj2&Lq88zz"),
        ('<property name="password">{}</property>', "Xk9fj2Lq88zz"),
        ("<name>db.password</name>\n  <value>{}</value>", "Xk9fj2Lq88zz"),
        ("<key>Password</key>\n<string>{}</string>", "Xk9fj2Lq88zz"),
        ("**Password:** {}\n", "Xk9fj2Lq88zz"),
    ]
    negatives = [
        *(
            "password = getpass()",
            "password = hash(plain)",
            "password = config['db']['login']",
        ),
        *(
            'PASSWORD=os.environ["DB_PASS"]',
            'token = request.headers.get("Authorization")',
        ),
        *(
            "Reset your password: https://site.test/reset",
            'token_url = "https://site.test/oauth2"',
        ),
        *(
            '<string name="password">Password</string>',
            '<label for="password">Kennwort</label>',
        ),
        *(
            "<name>db.password</name><value>${DB_PASS}</value>",
            "**Password:** required",
        ),
    ]
    docs = documents(
        spark, [template.format(value) for template, value in cases] + negatives
    )
    redacted = [
        row.text for row in redact_secrets(docs, forest).orderBy("doc_id").collect()
    ]
    expected = [template.format(REDACTION) for template, _ in cases] + negatives
    assert [
        text
        for text, expected_text in zip(redacted, expected, strict=True)
        if text != expected_text
    ] == []


def test_file_path_resolves_ambiguous_candidates(spark, forest):
    no_keyword_text = f"PAYMENTS={random_string(1, 40, HEX)}"
    common_password_text = 'password = "password123"'
    cases = [
        (no_keyword_text, "app/.env", 1),
        (no_keyword_text, "Cargo.lock", 0),
        (no_keyword_text, "news", 0),
    ]
    cases += [
        (common_password_text, "src/db.py", 1),
        (common_password_text, "tests/test_db.py", 0),
    ]
    docs = create_df(
        spark,
        "documents",
        [(n, case[0], None, case[1]) for n, case in enumerate(cases)],
    )
    rows = scan_secrets(docs, forest, path="source").orderBy("doc_id").collect()
    assert [(row.text, row.source, row.n_secrets) for row in rows] == cases


def test_quoted_password_boundaries_match_reference_parser(spark):
    rng, texts, expected = random.Random(0), [], []
    for _ in range(400):
        quote = rng.choice("\"'`")
        body = "x" + "".join(rng.choices(" ab1&;,.=<)\"'`\\é", k=20)) + f" {quote}"
        end = 0
        while body[end] != quote or body[end + 1 : end + 3] in [
            quote + c for c in "ab1"
        ]:
            end += 2 if body[end] in ("\\", quote) else 1
        texts.append(f"{rng.choice(['pwd=', 'Password : ', '--token '])}{quote}{body}")
        expected.append(body[:end])
    rows = (
        scan_secrets(documents(spark, texts), SecretForest((1,)))
        .orderBy("doc_id")
        .collect()
    )
    first_findings = [(row.text, row.findings[0]) for row in rows]
    assert [
        text[finding.start : finding.start + finding.length]
        for text, finding in first_findings
    ] == expected


def test_very_long_values_and_unclosed_quotes_scan_in_linear_time(spark, forest):
    texts = [
        f'password="{"ab " * 100_000}',
        "password=" + "a," * 100_000,
        "<pwd>" + "a " * 100_000,
    ]
    texts += ["password='x\n" * 5_000, "://a:" * 20_000, "--" * 100_000]
    texts += [" -u a -p" * 10_000, "é" * 200_000, "password is " * 10_000]
    texts += [" pwd=" + "a([" * 50_000, "<pwd><![CDATA[a" * 10_000]
    texts += ["<pwd><![CDATA[" + "a " * 100_000 + "]]>"]
    assert (
        scan_secrets(documents(spark, texts), forest)
        .filter("n_candidates >= 0")
        .count()
        == 12
    )


@pytest.mark.parametrize("n_lines", [470, 16_000])
def test_private_key_of_any_length_is_a_single_finding(spark, forest, n_lines):
    # Fake 30 KB and 1 MB keys: random characters between real ASCII armour header and footer lines.
    armour = "PGP PRIVATE KEY BLOCK-----"
    body = [random_string(n, 64, f"{MIXED}+/") for n in range(n_lines)]
    lines = [
        f"-----BEGIN {armour}",
        "Version: GnuPG v2.0-beta",
        "",
        *body,
        f"-----END {armour}",
    ]
    cases = {}
    for line_break in ("\n", "\r\n", "\n    ", "\\n"):
        key = line_break.join(lines)
        unterminated_key = line_break.join(lines[:-1])
        cases[f'"{key}" and "{key}"'] = f'"{REDACTION}" and "{REDACTION}"'
        cases[f'"{unterminated_key}" or "{key}"'] = f'"{REDACTION}" or "{REDACTION}"'
    rows = (
        scan_secrets(documents(spark, list(cases)), forest).orderBy("doc_id").collect()
    )
    assert [[finding.kind for finding in row.findings] for row in rows] == [
        ["private_key"] * 2
    ] * 8
    assert [row.redacted[:100] for row in rows] == list(cases.values())


def test_redacts_only_credentials_in_sample_data(spark, samples, forest):
    credential_pattern = (
        r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]+|(?<=token = ")[0-9a-f]+'
    )
    docs = jobs.read_table(spark, str(samples / "sf0.01"), "documents")
    scanned_df = scan_secrets(docs, forest, path="source")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))
    rows = scanned_df.collect()
    assert all(
        row.redacted == re.sub(credential_pattern, REDACTION, row.text) for row in rows
    )
    assert (
        0 < sum(row.n_secrets for row in rows) < sum(row.n_candidates for row in rows)
    )


def test_finding_offsets_are_correct_throughout_large_document(spark, forest):
    values = [random_string(n, 32) for n in range(1500)]
    dump = "".join(
        f"é😀 commit {random_string(v, 40, HEX)}\ntoken={v}\n" for v in values
    )
    (row,) = scan_secrets(documents(spark, [dump]), forest).collect()
    assert [
        dump[finding.start : finding.start + finding.length] for finding in row.findings
    ] == values


def test_preserves_edge_case_texts_and_other_columns(spark, forest):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "values", "doc", "found", "n", "votes"
    )
    assert redact_secrets(docs, forest, path="source").collect() == docs.collect()
    assert scan_secrets(documents(spark, []), forest).isEmpty()


def test_forest_trained_on_custom_labels_ignores_test_fixtures(spark):
    paths = ["tests/data.txt", "deploy/.env"]
    rows = [
        (n, f"token={random_string(n, 30)}", None, paths[n % 2]) for n in range(200)
    ]
    docs = create_df(spark, "documents", rows)
    findings = extract_secret_candidates(docs.filter("doc_id < 150"), path="source")
    custom_forest = fit_secret_forest(
        findings.withColumn("is_secret", col("path") == paths[1]), depth=4
    )
    scanned_rows = scan_secrets(
        docs.filter("doc_id >= 150"), custom_forest, path="source"
    ).collect()
    assert all(row.n_secrets == row.doc_id % 2 for row in scanned_rows)


def test_untrained_forest_flags_every_candidate(spark):
    untrained_forest = fit_secret_forest(generate_seed_findings(spark).limit(0))
    assert (
        scan_secrets(documents(spark, ["name=harmless"]), untrained_forest)
        .first()
        .n_secrets
        == 1
    )
