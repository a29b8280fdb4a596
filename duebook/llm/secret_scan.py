"""Detect and redact credentials using only Spark SQL functions.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters
out false positives: hashes, ids, placeholders and plain words. The forest is compiled into the
extraction expression, so a scan is a single pass over the texts with no shuffle or join.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duebook.learning.forests import Tree
from duebook.llm.columns import sql_string, expand_struct
from duebook.llm.examples import training_set
from duebook.llm.trees import fit_forest, vote_sql

MAX_EXAMPLES = 20_000
REDACTION = "[SECRET]"

_CONTEXT_CHARS = 48
_SUBTOTAL_STRIDE = 256

# Keywords that indicate a credential, a benign random value, or an example.
_PASSWORD_WORDS = (
    "passw(or)?d|passphrase|pwd|(_|require)pass\\b|identified by(?= ['\"])"
)
_CREDENTIAL_WORDS = (
    f"{_PASSWORD_WORDS}|secret|token|credential|auth\\b|bearer|key\\b|api_?key"
)
_BENIGN_WORDS = "sha-?\\d|md5|hash|checksum|digest|commit|revision|uuid|[ _]id\\b|etag|integrity|base64|version"
_EXAMPLE_WORDS = "example\\b(?!\\.)|sample|dummy|placeholder|fake|e\\.g\\."
# Suffixes of settings that describe a credential rather than hold one, e.g. "token_lifetime".
_PROPERTY_WORDS = (
    "timeout|ttl|lifetime|expiry|length|size|limit|name|header|type|path|file|policy"
)

_TOKEN_CHAR = r"[\w+/-]"
_KEY_ARMOUR = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Match any length up to the next armour line. Stopping there without backtracking keeps it linear.
_KEY_BODY = "(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
# For a key with no END line, match headers and base64. Lines may be indented or escaped.
_KEY_HEADER = r"(?:Version|Comment|Hash|Charset|Proc-Type|DEK-Info): [^\r\n\\]*+"
_UNTERMINATED_KEY_BODY = (
    rf"(?:[\w+/=]++|\\/|(?:[\r\n]|\\++[rn])[ \t]*+(?:{_KEY_HEADER})?)*+"
)
_ASSIGNMENT = r"""[=:]>?[ \t]{0,12}["'`]?"""
# Used to avoid matching a whole URL or credential name-value pair, as the secret is only a part.
_CANDIDATE_PREFIX = rf"[\w.+-]++(?:(?::\w++)?://|(?<=(?i:{_CREDENTIAL_WORDS}))[=:])"
# Strong signals: a credential name in an assignment, a command-line flag or a tag.
_CREDENTIAL_NAME = f"(?i:{_CREDENTIAL_WORDS})"
# A type hint, or the "value" key of a name-value pair, may separate the name from the operator.
_TYPE_HINT_OR_VALUE_KEY = r"""(?:: ?[\w&\[\]]{1,16}(?= =)|["']?,?\s{1,16}"?value)?"""
_NAME_IN_ASSIGNMENT = rf"""{_CREDENTIAL_NAME}\w{{0,20}}{_TYPE_HINT_OR_VALUE_KEY}\\?["']?\]?[ \t]{{0,12}}(?::=|[=:]>?)[ \t]{{0,12}}"""
_NAME_AS_FLAG = rf"--[\w-]{{0,24}}{_CREDENTIAL_NAME}[ \t]{{1,4}}"
_NAME_AS_TAG = (
    rf"<[\w:.-]{{0,24}}{_CREDENTIAL_NAME}\w{{0,20}}(?: [^<>]{{0,32}})?>\s{{0,16}}"
)
# Weak signals, more often followed by ordinary words: a password keyword in a sentence or
# statement, a name on the previous line, a short login flag, or a name in a call or property.
_NAME_IN_SENTENCE = (
    rf"(?i:(?:{_PASSWORD_WORDS})(?: is| was|\*\*)?:?(?:\*\*)?)[ \t]{{1,4}}"
)
_INDENT = r"\n[ \t]{1,16}"
_NAME_ON_PREVIOUS_LINE = rf"""{_CREDENTIAL_NAME}["']? ?[=:](?: [|>]-?)? ?\r?{_INDENT}"""
_LOGIN_FLAG = r"(?:mysql|mariadb|sshpass|login| -u)[^\r\n]{0,36} -p"
_NAME_IN_CALL = rf"""{_CREDENTIAL_NAME}(?:\(|["'], ?)"""
_NAME_OF_PROPERTY = rf'(?:name|key)="[\w.-]{{0,24}}{_CREDENTIAL_NAME}">|{_CREDENTIAL_NAME}</(?:name|key)>\s{{0,16}}<(?:value|string)>'
_HINT = f"{_NAME_IN_SENTENCE}|{_NAME_ON_PREVIOUS_LINE}|{_LOGIN_FLAG} ?|{_NAME_IN_CALL}|{_NAME_OF_PROPERTY}"
_CDATA = r"<!\[CDATA\["
# An unquoted value ends at whitespace, the next parameter, or closing punctuation.
_NEXT_PARAMETER = r"[&;,][\w.-]++(?: \w++)?="
_END_OF_VALUE = rf"""{_NEXT_PARAMETER}|["'`](?!\w)|[.,;)\]]{{1,4}}+(?![^\s"'])"""
_VALUE_START = rf"""(?!{_CANDIDATE_PREFIX}|[bru\\]["'])[^\s"'`=>]"""
_BALANCED_BRACKETS = r"""\([^\s"'`()]++\)|\[[^\s"'`\[\]]++\]"""
_UNQUOTED_VALUE = rf"{_VALUE_START}(?:{_BALANCED_BRACKETS}|(?!{_END_OF_VALUE})\S)*+"
# A setting at the start of a line has no open quote or bracket, so neither terminates its value.
_SETTING_VALUE = (
    r"(?<=(?m:^)(?:export )?[\w.-]{1,64} ?[=:] ?)"
    rf"{_VALUE_START}(?:(?!{_NEXT_PARAMETER}|[.,;]{{1,4}}+(?!\S))\S)*+"
)
# A quoted value directly after a password keyword is matched whole, regardless of its format.
_QUOTED_VALUE_GUARD = (
    rf"""(?:(?!{_CANDIDATE_PREFIX})|(?<=(?i:{_PASSWORD_WORDS})["']? ?[=:] ?["'`]))"""
)
_NOT_PLAIN_WORD = r"""(?![\w-]++=["'])\S\p{Ll}*+[^\s.,;:!?]"""
_INLINE_FLAG_VALUE = rf"(?<=-p)(?<={_LOGIN_FLAG}){_UNQUOTED_VALUE}"
_PRIVATE_KEY = f"-----BEGIN {_KEY_ARMOUR}(?:{_KEY_BODY}-----END {_KEY_ARMOUR}|{_UNTERMINATED_KEY_BODY})"
_URL_PASSWORDS = (
    r"""(?<=:)(?<=://[^\s/:@]{0,64}:)(?!\d++[?#])[^\s"'/]+(?=@[\w\[])""",
    r"""(?<=:)[^\s"':/@]{6,}+(?=@[\w-]++[.:/])""",
    r"(?<=://)[\w-]{16,}+(?=[:@])",
)
_OPENING_QUOTES = {quote: f"[bru]?{quote}(?:{quote * 2})?" for quote in "\"'`"}
# Values of any length that follow a credential name. Each pattern runs its cheapest check first.
_KEYWORD_PATTERNS = (
    *(
        rf"(?<={quote})(?:(?<=[=:>][ \t]{{0,12}}{opening})(?<={_NAME_IN_ASSIGNMENT}{opening})"
        rf"|(?<=[\s(,p]{opening})(?<=(?:{_NAME_AS_FLAG}|{_HINT}){opening}))"
        rf"{_QUOTED_VALUE_GUARD}(?!{quote})(?:[^{quote}\\\r\n]++|\\.|{quote * 2}\w)++(?={quote})"
        for quote, opening in _OPENING_QUOTES.items()
    ),
    rf'(?<=\\")(?<={_NAME_IN_ASSIGNMENT}\\")(?:[^"\\\r\n]++|\\[^"])++(?=\\")',
    rf"(?<=>\s{{0,16}})(?<={_NAME_AS_TAG})[^<\s]++(?:[ \t]++[^<\s]++)*+(?=\s*+</)",
    rf"(?<=A\[)(?<={_NAME_AS_TAG}{_CDATA})(?:(?!\]\]>|{_CDATA}).)++(?=\]\]>)",
    rf"(?<=>)(?<={_NAME_OF_PROPERTY})[^\s<>]++(?=</)",
    rf"(?<=[ \t])(?<={_NAME_AS_FLAG})(?!-){_UNQUOTED_VALUE}",
    rf"""(?<={_ASSIGNMENT})(?<={_NAME_IN_ASSIGNMENT}["'`]?)(?:{_SETTING_VALUE}|{_UNQUOTED_VALUE})""",
    rf"(?<={_INDENT})(?<={_NAME_ON_PREVIOUS_LINE})(?![\w-]++:\s){_UNQUOTED_VALUE}",
    rf"(?<=-p )(?<={_LOGIN_FLAG} )(?!-){_UNQUOTED_VALUE}",
    rf"(?<=[ \t])(?={_NOT_PLAIN_WORD})(?<={_NAME_IN_SENTENCE}){_UNQUOTED_VALUE}",
)
# Without a credential name, match on format alone: an assigned value of at least six characters,
# or a token of at least sixteen that is not an ordinary word.
_GENERIC_PATTERNS = (
    rf"""(?<={_ASSIGNMENT})(?!{_CANDIDATE_PREFIX})[^\s"'`=:>,;/][^\s"'`,;&]{{5,}}(?<![.)\]])""",
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}[a-z_+/-]*+[0-9A-Z])(?!(?<=:)//){_TOKEN_CHAR}{{16,}}+"
    rf"(?:\.{_TOKEN_CHAR}{{8,}}+){{0,4}}={{0,2}}",
)
# Alternatives are listed in order of precedence.
_CANDIDATE = (
    rf"{_PRIVATE_KEY}|(?<!\w)(?:{'|'.join(_URL_PASSWORDS + _KEYWORD_PATTERNS + _GENERIC_PATTERNS)})"
    f"|{_INLINE_FLAG_VALUE}"
)
# Every candidate contains or follows one of these, which are much cheaper to search for.
_CANDIDATE_PREFILTER = (
    rf"""[=:>"'`]|-[-p]|(?i:pass|pwd|identified)|{_TOKEN_CHAR}{{16}}"""
)

# Key prefixes of well-known providers.
_PROVIDER_PATTERNS = {
    "private_key": "-----BEGIN",
    "aws": "A[KS]IA[A-Z0-9]{16}$",
    "github": "gh[pousr]_|github_pat_",
    "gitlab": "glpat-",
    "slack": "xox[abpr]-",
    "stripe": "[sr]k_live_",
    "google": "AIza",
    "json_web_token": "eyJ",
}
# Words that are common in identifiers and placeholders but rare in random keys.
_DICTIONARY = """
    access account admin api app auth base build change class client code config data default dummy
    enter env error example factory fake false field file get handler here hidden host index input
    insert item key list load local login main manager name none null number object option pass
    password path placeholder private public read redacted replace request required response sample
    secret server service session set setting string test text the this todo token true type
    undefined user util value version word xxx yes your
""".split()
# Literals and type names that appear when a value is disabled or only declared.
_KEYWORDS = "any bool bytes int nil no off on str".split()
# Code that looks up a value: a call or subscript whose argument is quoted, an identifier or empty.
_FUNCTION_CALL = r"""[A-Za-z_.]+[(\[](["']|[A-Za-z_.]*[)\]]$)"""


def _matches_sql(field: str, pattern: str) -> str:
    return f"rlike(found.{field}, {sql_string(pattern)})"


def _name_contains_sql(words: str, ending: str = r"\w*") -> str:
    """Build SQL that checks whether the name, flag or tag before the value contains a keyword."""
    separator = rf"""(["'`\\\]\s=:>]|[bru](?=["'])|{_CDATA})"""
    return _matches_sql(
        "before",
        rf"(?i)({words}){ending}{_TYPE_HINT_OR_VALUE_KEY}( [^<>]*>)?{separator}*(?<!\w)\z",
    )


def _share(pattern: str) -> str:
    unmatched = f"regexp_replace(found.value, {sql_string(pattern)}, '')"
    return f"1 - length({unmatched}) / length(found.value)"


def _transition_rate_sql() -> str:
    """Build SQL for the per-character rate of changes between lowercase, uppercase and digits."""
    alphanumerics = string.ascii_lowercase + string.ascii_uppercase + string.digits
    char_classes = (
        f"translate(found.value, '{alphanumerics}', '{'a' * 26}{'A' * 26}{'0' * 10}')"
    )
    return f"(length(regexp_replace({char_classes}, 'a+|A+|0+', '.')) - 1) / length(found.value)"


# SQL expressions over the ``found`` struct, which holds a candidate's value, context and path.
_FEATURES = {
    "length": "length(found.value)",
    "transitions": _transition_rate_sql(),
    "digits": _share("[0-9]+"),
    "capitals": _share("[A-Z]+"),
    "hex_digits": _share("[0-9a-fA-F]+"),
    "vowels": _share("[aeiouAEIOU]+"),
    "separators": _share("[-_./]+"),
    "spaces": _share(" +"),
    "is_reference": _matches_sql(
        "value", rf"^(\$[{{(]|\$[A-Z_]+$|%\(|%s$|\{{|<|{_FUNCTION_CALL})|[(\[]$"
    ),
    "brackets": _share(r"[<>(){}\[\]*]+"),
    "non_ascii": _share(r"[^\x00-\x7F]"),
    "doubled": _share(r"(.)(?=\1)"),
    "dictionary": _share("(?i)" + "|".join(sorted(_DICTIONARY, key=len, reverse=True))),
    "is_keyword": _matches_sql("value", f"(?i)^({'|'.join(_KEYWORDS + _DICTIONARY)})$"),
    "has_issuer": _matches_sql(
        "value", f"(^| )({'|'.join(_PROVIDER_PATTERNS.values())})"
    ),
    "in_test_path": _matches_sql("path", "(?i)test|fixture|mock|example|sample|docs?/"),
    "in_config_path": _matches_sql(
        "path", r"(?i)\.env|config|settings|credential|\.(ya?ml|ini|pem)$"
    ),
    "in_lock_path": _matches_sql("path", r"(?i)lock|\.sum$|manifest"),
    "is_assigned": _matches_sql("before", rf"{_ASSIGNMENT}\z"),
    "in_url_login": f"{_matches_sql('before', r'://[^\s/:]*:\z')} AND {_matches_sql('after', '^@')}",
    "named_credential": _name_contains_sql(_CREDENTIAL_WORDS),
    "named_password": _name_contains_sql(_PASSWORD_WORDS, ending=r"\d*"),
    "named_secret": _name_contains_sql("secret", ending=""),
    "is_hinted": _matches_sql(
        "before", rf"""(?:{_HINT})(?<!(?i:{_PASSWORD_WORDS}):[ \t])["'`]?\z"""
    ),
    "is_set": _matches_sql(
        "before", r"""(?i)(identified by |with password |set_?password\()["']\z"""
    ),
    "is_parameter": _matches_sql("before", r"\w=\z|--[\w-]+ \z"),
    "ends_line": _matches_sql("after", r"^([\r\n]|\z)"),
    "is_enclosed": _matches_sql("after", r"""^(\\?["'`]|\s*</|\]\]>)"""),
    "named_harmless": _matches_sql("before", rf"(?i)({_BENIGN_WORDS})\w*\W+\z"),
    "named_property": _matches_sql(
        "before", rf"(?i)({_PROPERTY_WORDS})\W*{_ASSIGNMENT}\z"
    ),
    "near_credential": _matches_sql("before", f"(?i){_CREDENTIAL_WORDS}"),
    "near_example": " OR ".join(
        _matches_sql(side, f"(?i){_EXAMPLE_WORDS}") for side in ("before", "after")
    ),
}
_FEATURE_COLUMNS = [f"double({sql}) AS {name}" for name, sql in _FEATURES.items()]


@dataclass(frozen=True)
class SecretForest:
    """Random forest that flags a candidate if its share of tree votes is at least ``min_votes``."""

    trees: tuple[Tree, ...]
    min_votes: float = 0.5


def fit_secret_forest(
    findings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 21,
    depth: int = 12,
    seed: int = 0,
) -> SecretForest:
    """Train the classifier on at most ``max_examples`` labelled candidates.

    ``findings`` is the output of :func:`extract_secret_candidates` plus an ``is_secret`` label.
    Rows without a value or label are ignored, and other nulls are treated as empty strings. With
    no training examples, the forest errs on the safe side and flags every candidate.
    """
    fields = (
        f"ifnull(`{name}`, '') AS `{name}`"
        for name in ("value", "before", "after", "path")
    )
    examples = (
        findings.filter("value != '' AND is_secret IS NOT NULL")
        .selectExpr(
            f"struct({', '.join(fields)}) AS found", "double(is_secret) AS label"
        )
        .selectExpr(*_FEATURE_COLUMNS, "label")
    )
    with training_set(examples, max_examples) as sample:
        if sample.isEmpty():
            return SecretForest((1,))
        return SecretForest(fit_forest(sample, list(_FEATURES), n_trees, depth, seed))


def extract_secret_candidates(
    docs: DataFrame, text: str = "text", path: str | None = None
) -> DataFrame:
    """Return one row per candidate for labelling: ``value``, ``before``, ``after`` and ``path``."""
    return docs.selectExpr(f"inline({_with_candidates_sql(text, path, 'candidates')})")


def scan_secrets(
    docs: DataFrame, forest: SecretForest, text: str = "text", path: str | None = None
) -> DataFrame:
    """Scan for secrets and add ``n_candidates``, ``n_secrets``, ``findings`` and ``redacted``.

    Each finding holds the secret's ``start`` (a zero-based code point offset), ``length``, ``kind``
    and fraction of tree ``votes``. ``path`` names a column with the source path of the text.

    Values of any length are classified when they follow a credential name, flag or tag, or appear
    in a URL's user info. Quoted values extend to the closing quote. The same applies after a weak
    signal (a name in a call, statement or sentence, a name on the previous line, or the ``-p`` flag
    of a login command), except that plain words are left unredacted. Elsewhere a value needs at
    least six characters after ``=`` or ``:``, or sixteen in free text, because shorter ones are
    indistinguishable from words.

    A null text has no candidates and stays null. All rows are preserved, including duplicates, and
    empty input gives empty output. Existing columns with the output names are overwritten. Texts
    are never truncated, and scanning one takes a few times its size in memory.
    """
    return expand_struct(docs, _build_scan_column(forest, text, path))


def redact_secrets(
    docs: DataFrame, forest: SecretForest, text: str = "text", path: str | None = None
) -> DataFrame:
    """Replace each secret in the text column with ``REDACTION``, keeping all rows and columns."""
    return docs.withColumn(text, _build_scan_column(forest, text, path)["redacted"])


def _build_scan_column(forest: SecretForest, text: str, path: str | None) -> Column:
    vote_count = _let_sql(
        features=f"struct({', '.join(_FEATURE_COLUMNS)})",
        result=f"({' + '.join(vote_sql(tree, 'features') for tree in forest.trees)})",
    )
    provider_cases = " ".join(
        f"WHEN rlike(values[n], {sql_string(f'^({prefix})')}) THEN '{provider}'"
        for provider, prefix in _PROVIDER_PATTERNS.items()
    )
    finding = f"""struct({_candidate_offset_sql("n")} AS start, length(values[n]) AS length,
        CASE {provider_cases} ELSE 'generic' END AS kind, votes[n] AS votes)"""
    is_secret = f"votes[n] >= {forest.min_votes!r}D"
    redacted_part = f"if({is_secret}, {sql_string(REDACTION)}, value) || gaps[n + 1]"
    report = _let_sql(
        votes=f"transform(candidates, found -> {vote_count} / {len(forest.trees)})",
        accepted=f"filter(transform(values, (value, n) -> n), n -> {is_secret})",
        steps="transform(values, (value, n) -> length(gaps[n]) + length(value))",
        strides=f"""transform(sequence(1, size(steps) + 1, {_SUBTOTAL_STRIDE}),
            first -> {_array_sum_sql(f"slice(steps, first, {_SUBTOTAL_STRIDE})")})""",
        result=f"""struct(size(values) AS n_candidates, size(accepted) AS n_secrets,
            transform(accepted, n -> {finding}) AS findings,
            gaps[0] || array_join(transform(values, (value, n) -> {redacted_part}), '') AS redacted)""",
    )
    return expr(_with_candidates_sql(text, path, report))


def _with_candidates_sql(text: str, path: str | None, result: str) -> str:
    """Build SQL that evaluates ``result`` with ``candidates``, ``values`` and ``gaps`` in scope."""
    pattern = sql_string(_CANDIDATE)
    # Include adjacent candidates in the context, because a long name is itself a candidate.
    before = "concat_ws('', get(gaps, n - 1), get(values, n - 1), gaps[n])"
    after = "concat_ws('', gaps[n + 1], get(values, n + 1), get(gaps, n + 2))"
    return _let_sql(
        doc=f"struct(`{text}` AS text, ifnull({f'`{path}`' if path else 'NULL'}, '') AS path)",
        values=f"""if(rlike(doc.text, {sql_string(_CANDIDATE_PREFILTER)}),
            regexp_extract_all(doc.text, {pattern}, 0), array())""",
        gaps=f"if(size(values) > 0, split(doc.text, {pattern}), array(doc.text))",
        candidates=f"""transform(values, (value, n) -> struct(value AS value,
            right({before}, {_CONTEXT_CHARS}) AS before,
            left({after}, {_CONTEXT_CHARS}) AS after, doc.path AS path))""",
        result=result,
    )


def _candidate_offset_sql(index: str) -> str:
    """Build SQL for a candidate's offset. Subtotals keep this cheap for texts with many keys."""
    full_strides = _array_sum_sql(
        f"slice(strides, 1, int({index} DIV {_SUBTOTAL_STRIDE}))"
    )
    remainder = _array_sum_sql(
        f"slice(steps, {index} - {index} % {_SUBTOTAL_STRIDE} + 1, {index} % {_SUBTOTAL_STRIDE})"
    )
    return f"{full_strides} + {remainder} + length(gaps[{index}])"


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0L, (total, item) -> total + item)"


def _let_sql(result: str, **bindings: str) -> str:
    """Wrap ``result`` in let bindings, each evaluated once and able to reference earlier ones.

    Separate columns would not work: Spark may inline one into a lambda and evaluate it per element.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
