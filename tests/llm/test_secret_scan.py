"""Test the secret patterns against brute force, and the lexer across code and config syntaxes.

All credentials in this module are fake.
"""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from starforge.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_rows

SECRET_VALUE = "Zq7!mV2#xLp9"
SECRET_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    *"=: \"'\n😀",
    "0a" * 8,
    "B2" * 3,
]
SYNTAX_FRAGMENTS = [
    "pwd",
    "name",
    "value",
    "var ",
    "ENV ",
    '"""',
    "<<E",
    "E",
    *'=:|,+()[]`\\ "\n',
]


def literals(text):
    return [
        text[start:end] for kind, start, end in secret_spans(text) if kind == "literal"
    ]


@given(st.lists(st.sampled_from(SECRET_FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert [
        s for s in secret_spans(text) if s[0] != "literal"
    ] == brute_force.find_pattern_spans(text)


@pytest.mark.parametrize(
    "template",
    [
        'db_pass = "{}"',
        "export SMTP_PWD={}",
        '{{"user": "bo", "clientSecret": "{}"}}',
        "credentials:\n  passphrase: {}",
        'signingKey := "{}"',
        "'auth_key' => '{}',",
        'settings["privateKey"] = b"{}"',
        'master_key: str = "{}"',
        "connect(host, pwd='{}')",
        "run --db-pass={} --verbose",
        "<Passphrase>{}</Passphrase>",
        '<add key="DbPassword" value="{}"/>',
        '#define WIFI_PSK "{}"',
        'props.put("ssl.key.password", "{}");',
        'source.setPassword("{}");',
        'a = "{}"\nb = a\nother = 1\nself.password = b',
        'PART="{}"\nDB_PASS="${{PART}}"',
        'user, pwd = "Adm1n!Adm1n!", "{}"',
        'var pwd, user = "{}", "Adm1n!Adm1n!"',
        'var dbPass string = "{}"',
        'static char psk[] = "{}";',
        'char psk[64] = "{}";',
        "ENV DB_PASS {}",
        "env:\n  - name: DB_PASS\n    value: {}",
        '{{"Name": "db_pass", "Value": "{}"}}',
        'const dbPass =\n    "{}";',
        'db_pass = \\\r\n    "{}"',
        'db_pass = """{}"""',
        "script: |\n  export DB_PASS={}\n  run",
        'x = "{}"\nheaders = {{"Authorization": f"Bearer {{x}}"}}',
    ],
)
def test_detects_literals_assigned_to_sensitive_names(template):
    assert literals("Près d'ici 😀\n" + template.format(SECRET_VALUE)) == [SECRET_VALUE]


@pytest.mark.parametrize(
    "template",
    [
        'private_key = """\n  {}\n"""\nport = 80',
        "pem = r'''{}'''\nsigning_key = pem",
        "const privateKey = `{}`;",
        "private_key: |\n  {}\n\nport: 80",
        "private_key: >-\r\n  {}",
        "private_key = <<-EOT\n  {}\n  EOT\nport = 80",
        "PRIVATE_KEY=$(cat <<'END'\n{}\nEND\n)",
    ],
)
def test_detects_entire_multiline_literal(template):
    key = "-----BEGIN MADE-UP KEY-----\n  bWFkZSB1cCBmb3I\n\n  YSB0ZXN0==\n  -----END-----"
    assert literals("Près d'ici 😀\n" + template.format(key)) == [key]


def test_yaml_block_scalar_in_list_ends_at_next_key():
    assert literals(f"- passphrase: |\n    {SECRET_VALUE}\n  user: Adm1n!Adm1n!") == [
        SECRET_VALUE
    ]


@pytest.mark.parametrize(
    "template",
    ['pwd = (\n  "{}"\n  "{}"\n)', 'pwd = "{}" +\n  "{}";', 'pwd = "{}"\n  + "{}";'],
)
def test_tracks_values_across_line_continuations(template):
    text = template.format(SECRET_VALUE, "T4il$Part9") + '\n"Oth3r!Oth3r!"'
    assert literals(text) == [SECRET_VALUE, "T4il$Part9"]


@given(
    st.lists(st.sampled_from([*SYNTAX_FRAGMENTS, SECRET_VALUE]), max_size=30).map(
        "".join
    )
)
def test_spans_are_in_bounds_for_arbitrary_syntax(text):
    assert all(0 <= start < end <= len(text) for _, start, end in secret_spans(text))


def test_tracks_concatenations_and_reassignments():
    text = (
        f'head = "Old1!Old2!"\nhead = "{SECRET_VALUE}"\ndb_pass = head + "T4il$Part9"'
    )
    assert literals(text) == [SECRET_VALUE, "T4il$Part9"]


@pytest.mark.parametrize(
    "text",
    [
        f'title = "{SECRET_VALUE}"',
        f'if pwd == "{SECRET_VALUE}":',
        'pwd = os.environ["DB_PWD"]',
        'pwd = "${DB_PWD}"',
        'pwd = "<your password>"',
        'pwd = "********"',
        'password_file = "/run/Secrets/db1"',
        "The secret: it's all in the timing.",
        'pass: "Please enter it again"',
        f'pwd = ""\n"{SECRET_VALUE}"',
        f'pwd = """\n{SECRET_VALUE}',
        f"pwd = <<END\n{SECRET_VALUE}",
        f"notes: |\n  {SECRET_VALUE}",
        f'credentials:\n  "{SECRET_VALUE}": 1',
        f"- name: COLOUR\n  value: {SECRET_VALUE}",
        f'pwd, title = None, "{SECRET_VALUE}"',
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


def test_scans_pathological_lines_in_linear_time():
    chain = 'v0 = "Zq7!mV2#"\n' + "".join(
        f"v{n + 1} = v{n} + v{n}\n" for n in range(10_000)
    )
    start = time.process_time()
    assert len(literals(chain + "pwd = v10000")) == 1
    for fragment in ['\\"', "<a>", "a=", "'' ", "token ", "a+ ", "${", "A"]:
        secret_spans("pwd = " + fragment * 50_000)
    assert time.process_time() - start < 20


def test_scans_pathological_blocks_in_linear_time():
    start = time.process_time()
    secret_spans("".join(f"pwd = <<T{n}\n" for n in range(30_000)))
    for fragment in [
        "pwd: |\n",
        'pwd = """',
        "a=`",
        '"a" +\n',
        'pwd = (\n"a"\n',
        "pwd = <<E\n",
    ]:
        secret_spans("pwd = " + fragment * 30_000 + "\nE")
    assert time.process_time() - start < 20


def test_scans_and_redacts_edge_case_rows(spark):
    text = f"é token = {'ab12' * 8} and AKIA{'Q' * 16}\npwd = '{SECRET_VALUE}'"
    docs_df = documents(spark, [*make_edge_case_rows(), (0, text)]).withColumn(
        "secrets", lit("x")
    )
    findings_df = find_secrets(docs_df).select("doc_id", inline("secrets"))
    spans = [
        ("assign", 2, 42),
        ("hex", 10, 42),
        ("access", 47, 67),
        ("literal", 75, 87),
    ]
    assert_rows(findings_df, [(0, *span) for span in spans])
    redacted = [*make_edge_case_rows(), (0, "é # and #\npwd = '#'")]
    assert_rows(redact_secrets(docs_df, "#"), [(*row, "x") for row in redacted])
    assert find_secrets(docs_df.limit(0)).collect() == []
