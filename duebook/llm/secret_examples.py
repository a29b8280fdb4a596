"""A seed dataset of labelled findings, for teams that have not yet labelled their own candidates.

All values are synthetic. Each is generated from a mask using a hash, and only mimics the format of
a real credential or a common false positive.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.columns import sql_string

# In a mask, "{hex:40}" expands to 40 characters from the "hex" alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "caps": string.ascii_uppercase,
    "letters": string.ascii_letters,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%@?",
    "wild": string.ascii_letters + string.digits * 2 + "!#$%@?&;,^~+*_./:-",
    "word": "aaeeeeiioouttnnrrsshhldcmbgwp",
    "shout": "AAEEEEIIOOUTTNNRRSSHHLDCMBGWP",
    "accented": "aeiouéèüöñtnrsl",
}
_PRIVATE_USE_START = 0xE000

_UUID = "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"
_HASHES = ("{hex:16}", "{hex:32}", "{hex:40}", "{hex:64}", _UUID)
_KEYS = ("{base62:20}", "{base62:32}", "{base64:40}", "{base64:86}==", "{base36:24}")
_PASSWORDS = (
    "{typed:8}",
    "{typed:14}",
    "{letters:10}",
    "{letters:14}",
    "{hex:10}",
    "{hex:20}",
    "{word:6}{digit:3}",
    "{digit:12}",
)
_USER_CHOSEN_PASSWORDS = (
    "{typed:3}",
    "{typed:4}",
    "{typed:5}",
    "{typed:6}",
    "{digit:4}",
    "{word:3}{digit:1}",
    "{wild:12}",
    "{wild:18}",
)
_PLAIN_PASSWORDS = (
    *("{word:3}", "{word:5}", "{word:9}", "{shout:1}{word:7}"),
    *("{word:3}app{word:3}", "{word:5}test", "main{word:4}"),
)
_PASSPHRASES = (
    "{word:7} {word:5} {word:7} {word:6}",
    "{word:5} {word:6} {word:4}",
    "{word:6} {word:8}",
    "{shout:1}{word:6} {word:5} {word:7} {word:6}",
    "{word:5} {typed:4} {word:6}{digit:2}",
    "{word:4}-{word:7}-{word:5}-{word:6}",
)
_PROVIDER_TOKENS = (
    "AKIA{base32:16}",
    "ASIA{caps:16}",
    "AKIA{shout:16}",
    "ghp_{base62:36}",
    "glpat-{base62:20}",
    "xoxb-{digit:12}-{digit:12}-{base62:24}",
    "sk_live_{base62:24}",
    "AIza{base62:35}",
    "eyJ{base62:33}.eyJ{base62:60}.{base62:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64:64}\n{base64:64}\n-----END PRIVATE KEY-----",
)
_PLACEHOLDERS = (
    "changeme",
    "password",
    "required",
    "undefined",
    "xxxxxxxxxxxxxxxx",
    "********",
    "YOUR_API_KEY_HERE",
    "your-token-here",
    "<insert-secret>",
    "${DB_PASSWORD}",
    "os.environ[",
    "settings.secret_key",
    "getAccessToken(",
    "[SECRET",
    "ghp_" + "x" * 36,
    "AKIA" + "X" * 16,
)
_NON_SECRET_LITERALS = (
    *("true", "false", "null", "None", "no", "off", "str", "String"),
    *("***", "...", "xxx", "?", "-", "%s", "{{ vault_value }}"),
    *(
        "$PASS",
        "${shout:6}",
        "${caps:2}_{shout:4}",
        "${shout:5}_{caps:3}",
        "$({word:3}",
    ),
    *("{word:6}()", "{word:4}({word:5})", "{word:3}.{word:6}['{shout:7}']"),
)
_MESSAGES = (
    "Enter your password",
    "Password is required",
    "your password here",
    "{shout:1}{word:4} the password",
    "Your password {word:2} {word:3} {word:5}",
)
_SHORT_VALUES = (
    "{word:2}",
    "{word:4}",
    "{shout:1}{word:3}",
    "{digit:1}",
    "{digit:2}",
    "{digit:4}",
)
_WORDS = ("{word:7}", "{word:12}", "{shout:1}{word:8}", "{accented:9}", "{shout:8}!!")
_NAMES_AND_NUMBERS = (
    "{shout:16}",
    "{shout:20}",
    "{shout:26}",
    "{shout:6}_{shout:5}_{shout:7}",
    "{word:5}{shout:1}{word:6}{shout:1}{word:7}",
    "{word:6}-{word:4}-{word:7}-{digit:4}",
    "com/{word:5}/{digit:4}/{word:9}",
    "RequestHandlerFactory2",
    "{digit:16}",
    "{digit:19}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "{caps:2}{digit:20}",
)
_SETTINGS = (
    "{digit:4}-{digit:2}-{digit:2}",
    "{digit:1}.{digit:2}.{digit:2}",
    "{digit:3}.{digit:2}.{digit:3}.{digit:1}",
    "#{hex:6}",
    "{word:6}.{digit:2}@{word:5}.com",
    "{word:6}{digit:2}",
    "{digit:6}",
    "{digit:8}",
)
_MIXED_PASSWORDS = (
    *("{base62:8}{digit:1}", "{base62:12}", "{typed:10}", "{wild:14}", "{base62:24}"),
    *("{hex:20}", "{word:6}{digit:3}", "{shout:1}{word:5}{digit:2}!"),
)
_TERMS = (
    *("{word:4}", "{word:8}", "{shout:1}{word:6}", "{shout:5}", "{word:5}-{word:6}"),
    *(
        "{word:4}_{word:5}",
        "{word:4}{shout:1}{word:4}",
        "{word:4}/{word:6}",
        "({word:6}",
    ),
    *(
        "{caps:3}-{digit:3}",
        "{caps:2}{digit:1}",
        "{digit:1}",
        "{digit:3}",
        "{digit:4}:{digit:2}",
    ),
    *("{word:3}'{word:1}", "${shout:6}", "<your-password>", "YOUR_PASSWORD"),
)

# Each context is the text surrounding a value, with "|" marking the value's position.
_PROSE_CONTEXTS = (" | ", "\n|. ", " (|) ")
_CREDENTIAL_CONTEXTS = (
    " password=| ",
    " passwd: |\n",
    ' token = "|" ',
    " API_KEY=|\n",
    ' "client_secret": "|", ',
    " secret_key = '|'\n",
    " <apiKey>|</apiKey>",
    " --token | ",
)
_QUOTED_PASSWORD_CONTEXTS = (
    ' password = "|"\n',
    " 'passphrase': '|', ",
    " <password>|</password>",
)
_PASSWORD_CONTEXTS = (
    *_QUOTED_PASSWORD_CONTEXTS,
    " DB_PASSWORD=| ",
    " pwd: |\n",
    " --password | ",
)
_NON_PASSWORD_CONTEXTS = (
    " Password: | ",
    " your password: | ",
    " password = |, ",
    " PASSWORD_MODE=|\n",
)
_SET_PASSWORD_CONTEXTS = (
    " IDENTIFIED BY '|';\n",
    " WITH PASSWORD '|' ",
    ' user.setPassword("|");',
)
_HINT_CONTEXTS = (
    *(
        " my password is | ",
        " the password was |. ",
        " login me password |\n",
        " requirepass |",
    ),
    *("\npassword:\n  |\n", '\n"token":\n  "|",'),
    *(" define('DB_PASSWORD', '|');", ' addToken("|")'),
    *(" mysql -u root -p| ", " sshpass -p | ", " login -u me -p '|'\n"),
    *(' <entry key="password">|</entry>', " <name>db.password</name><value>|</value>"),
)
_URL_CONTEXTS = (" postgres://admin:|@db.test/", " redis://:|@cache ")
_AUTH_CONTEXTS = (" Authorization: Bearer |\n", *_URL_CONTEXTS)
_LOOKUP_KEY_CONTEXTS = (
    " the secret: | ",
    " the key: | ",
    ' key="|" ',
    " <key>|</key>",
    " next token: | ",
)
_GENERIC_CONTEXTS = ("\nMAILER=|\n", '\n  billing: "|"\n')
_BENIGN_CONTEXTS = (
    " commit | ",
    " sha256: |\n",
    ' "checksum": "|", ',
    " request_id=| ",
    ";base64,|",
)
_SETTING_CONTEXTS = (" name=| ", " Note: | ", ' value = "|"\n')
_PROPERTY_CONTEXTS = (
    " token_lifetime=| ",
    " PASSWORD_POLICY=|\n",
    ' "secretName": "|", ',
)

_CONFIG_PATHS = (".env", "config/app.yml", "deploy/credentials.ini")
_LOCKFILE_PATHS = ("yarn.lock", "go.sum", "pnpm-lock.yaml")
_TEST_PATHS = ("tests/login.py", "docs/setup.md", "fixtures/users.json")
_OTHER_PATHS = ("", "", "", "web", "books", "src/main.py")
_ALL_PATHS = _CONFIG_PATHS + _LOCKFILE_PATHS + _TEST_PATHS + _OTHER_PATHS
_COMMON_PASSWORDS = (
    "password{digit:3}",
    "test{digit:4}",
    "secret{digit:1}",
    "admin{digit:3}",
)

# Each spec is (is_secret, value masks, contexts, file paths).
_EXAMPLE_SPECS = (
    (
        True,
        _PROVIDER_TOKENS,
        _PROSE_CONTEXTS * 2
        + _CREDENTIAL_CONTEXTS
        + _SETTING_CONTEXTS
        + (" key_id = |\n",),
        _ALL_PATHS,
    ),
    (
        True,
        _HASHES + _KEYS + _PASSWORDS,
        _CREDENTIAL_CONTEXTS + _AUTH_CONTEXTS,
        _ALL_PATHS,
    ),
    (True, _USER_CHOSEN_PASSWORDS, _PASSWORD_CONTEXTS + _URL_CONTEXTS, _ALL_PATHS),
    (True, _USER_CHOSEN_PASSWORDS[-2:], _CREDENTIAL_CONTEXTS, _ALL_PATHS),
    (True, _PLAIN_PASSWORDS, _PASSWORD_CONTEXTS * 2, _ALL_PATHS),
    (
        True,
        _PASSPHRASES,
        (*_QUOTED_PASSWORD_CONTEXTS, ' secret = "|"\n') * 2,
        _ALL_PATHS,
    ),
    (True, _MIXED_PASSWORDS, _HINT_CONTEXTS + _SET_PASSWORD_CONTEXTS, _ALL_PATHS),
    (True, _PLAIN_PASSWORDS + _PASSPHRASES[:2], _SET_PASSWORD_CONTEXTS, _ALL_PATHS),
    (False, _TERMS, _HINT_CONTEXTS, _ALL_PATHS),
    (False, _PLACEHOLDERS[:10], _SET_PASSWORD_CONTEXTS, _ALL_PATHS),
    (False, _PLAIN_PASSWORDS, _NON_PASSWORD_CONTEXTS, _ALL_PATHS),
    (
        False,
        _HASHES + _NAMES_AND_NUMBERS,
        _PROSE_CONTEXTS + _BENIGN_CONTEXTS,
        _ALL_PATHS,
    ),
    (False, _NAMES_AND_NUMBERS, _SETTING_CONTEXTS, _ALL_PATHS),
    (False, _KEYS, _BENIGN_CONTEXTS, _ALL_PATHS),
    (
        False,
        _PLACEHOLDERS,
        _CREDENTIAL_CONTEXTS + _AUTH_CONTEXTS + _QUOTED_PASSWORD_CONTEXTS,
        _ALL_PATHS,
    ),
    (False, _NON_SECRET_LITERALS, _PASSWORD_CONTEXTS, _ALL_PATHS),
    (
        False,
        _MESSAGES,
        _QUOTED_PASSWORD_CONTEXTS + _LOOKUP_KEY_CONTEXTS[2:4],
        _ALL_PATHS,
    ),
    (False, _WORDS + _SETTINGS, _SETTING_CONTEXTS * 2 + _PROPERTY_CONTEXTS, _ALL_PATHS),
    (
        False,
        _WORDS + _SHORT_VALUES + _PASSPHRASES[:3],
        _LOOKUP_KEY_CONTEXTS + _PROPERTY_CONTEXTS,
        _ALL_PATHS,
    ),
    # These labels depend on the path: a random value in a generic context is a key in config files
    # and a checksum elsewhere, and a common password in a test is not a real credential.
    (True, _HASHES[1:4] + _KEYS, _GENERIC_CONTEXTS * 2, _CONFIG_PATHS),
    (False, _HASHES[1:4] + _KEYS, _GENERIC_CONTEXTS, _LOCKFILE_PATHS),
    (False, _HASHES, _GENERIC_CONTEXTS + _SETTING_CONTEXTS, _TEST_PATHS + _OTHER_PATHS),
    (True, _COMMON_PASSWORDS, _PASSWORD_CONTEXTS, _CONFIG_PATHS + _OTHER_PATHS),
    (False, _COMMON_PASSWORDS, _PASSWORD_CONTEXTS, _TEST_PATHS),
)
_FILLER_PHRASES = (
    *["and so on"] * 5,
    "the key is kept",
    "a password for",
    "for example",
    "a hash of",
)


def generate_seed_findings(
    spark: SparkSession, rows_per_template: int = 10
) -> DataFrame:
    """Generate deterministic rows of ``value``, ``before``, ``after``, ``path``, ``is_secret``."""
    specs_sql = ", ".join(
        f"""struct({is_secret} AS is_secret, {_sql_string_array(map(_expand_mask, masks))} AS masks,
            {_sql_string_array(contexts)} AS places, {_sql_string_array(paths)} AS paths)"""
        for is_secret, masks, contexts, paths in _EXAMPLE_SPECS
    )
    markers = (chr(_PRIVATE_USE_START + i) for i in range(len(_ALPHABETS)))
    alphabets_sql = f"map_from_arrays({_sql_string_array(markers)}, {_sql_string_array(_ALPHABETS.values())})"
    char_choices_sql = f"transform(split(mask, ''), mark -> ifnull(try_element_at({alphabets_sql}, mark), mark))"
    sample_char_sql = (
        "(choice, n) -> substr(choice, pmod(hash(lot, n), length(choice)) + 1, 1)"
    )

    def sample_element(array_sql: str, salt: str) -> str:
        return f"{array_sql}[pmod(hash(lot, '{salt}'), size({array_sql}))]"

    return (
        spark.range(rows_per_template, numPartitions=2)
        .selectExpr("id", f"inline(array({specs_sql}))")
        .selectExpr("id", "is_secret", "paths", "places", "explode(masks) AS mask")
        .selectExpr(
            "id", "is_secret", "paths", "mask", "posexplode(places) AS (turn, place)"
        )
        .selectExpr("*", "xxhash64(id, mask, turn, is_secret) AS lot")
        .selectExpr(
            f"array_join(transform({char_choices_sql}, {sample_char_sql}), '') AS value",
            f"{sample_element(_sql_string_array(_FILLER_PHRASES), 'before')} || split_part(place, '|', 1) AS before",
            f"split_part(place, '|', 2) || {sample_element(_sql_string_array(_FILLER_PHRASES), 'after')} AS after",
            f"{sample_element('paths', 'path')} AS path",
            "is_secret",
        )
    )


def _expand_mask(mask: str) -> str:
    """Expand each ``{alphabet:n}`` placeholder to ``n`` private-use markers for that alphabet."""
    alphabet_names = list(_ALPHABETS)
    return re.sub(
        r"\{(\w+):(\d+)\}",
        lambda match: chr(_PRIVATE_USE_START + alphabet_names.index(match[1]))
        * int(match[2]),
        mask,
    )


def _sql_string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(sql_string, values))})"
