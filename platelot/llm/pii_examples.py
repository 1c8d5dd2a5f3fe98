"""Synthetic annotated sentences for training the default PII model.

If you have your own annotated data, train on it instead of or in addition to these examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from platelot.schemas import INT, TEXT, build_schema
from platelot.sources.scratch import create_local_df

ANNOTATED_SCHEMA = build_schema(
    text=TEXT, spans=ArrayType(build_schema(kind=TEXT, start=INT, end=INT))
)

# Template placeholders: <d4> is four random digits, <w> a word, and <c> the Luhn check digit.
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
# Per kind: templates that are always PII, templates that are PII only after a cue, and the cues.
_PII_TEMPLATES = {
    "email": (
        [
            "<w> [at] <w> [dot] com",
            "<w>(at)<w>.org",
            "<w> at <w> dot net",
            "<w>é@<w>.fr",
            "<w>.<w> @ <w>.com",
            "<w><d2>{at}<w>{dot}de",
            "<w>.<d2>@<w>.<w>.com",
        ],
        ["<w><d1> at <w>.com"],
        ["Email:", "contact", "write to", "reach me:", "e-mail us,", "correo"],
    ),
    "ip": (
        [
            "2001:db8:<x4>:<x4>:<x4>:<x3>:<x4>:<x4>",
            "2001:db8::<x4>:<x4>",
            "fe80::<x4>:<x3>:<x4>",
            "1<d2>[.]<d2>[.]<d1>[.]<d2>",
        ],
        [],
        ["IP", "from host", "client address", "server:"],
    ),
    "card": (
        ["4<d3>.<d4>.<d4>.<d3><c>", "5<d3> <d4> <d4> <d3><c>", "4<d14><c>"],
        ["4<d3> <d4> <d4> <d4>", "5<d15>", "3<d3>-<d6>-<d5>"],
        ["card number", "Visa", "my card is", "Kreditkarte:", "tarjeta"],
    ),
    "phone": (
        [
            "(<d3>) <d3>-<d4>",
            "<d3>-<d3>-<d4>",
            "<d3>.<d3>.<d4>",
            "0<d1> <d2> <d2> <d2> <d2>",
            "(0<d2>) <d4> <d4>",
        ],
        [
            "<d3>-<d4>",
            "<d10>",
            "0<d3> <d7>",
            "0<d2>/<d8>",
            "<d3> <d3> <d3>",
            "<d3> <d3> <d4>",
        ],
        ["Call", "call us on", "Tel.:", "phone number is", "mobile", "Fax", "Telefon"],
    ),
    "iban": (
        [
            "DE<d2> <d4> <d4> <d4> <d4> <d2>",
            "GB<d2> <u4> <d4> <d4> <d4> <d2>",
            "FR<d25>",
            "ES<d22>",
            "DE<d20>",
        ],
        ["NL<d2><u4><d10>"],
        ["IBAN", "account number:", "Konto"],
    ),
    "ssn": (
        ["<d3>-<d2>-<d4>"],
        ["<d9>", "<d3> <d2> <d4>"],
        ["SSN", "social security number", "ssn is"],
    ),
    "secret": (
        ["AKIA<k15><d1>", "ghp_<m35><d1>", "sk-<m31><d1>", "xoxb-<d11>-<m24>"],
        ["<x40>", "<x32>", "<m23><d1>", "<m39><d1>", "<k31><d1>"],
        ['token = "', "API_KEY=", "password:", "Bearer", "the secret is"],
    ),
}
# Hard negatives: templates that resemble PII, and the cues that precede them.
_NON_PII_TEMPLATES = [
    "20<d2>-0<d1>-1<d1>",
    "1<d1>.0<d1>.19<d2>",
    "0<d1>/2<d1>/20<d2>",
    "19<d2>-20<d2>",
    "20<d2>-0<d1>-1<d1> 1<d1>:<d2>",
    "1<d1>:<d2>:<d2>",
    "<d1>.<d8>",
    "<d2>.<d12>",
    "<d2> <d3> <d3>",
    "<d1>.<d3>.<d3>",
    "978-<d1>-<d2>-<d6>-<d1>",
    "<d7>",
    "<d8>",
    "<d13>",
    "<d16>",
    "<d24>",
    "<d2> <d2> <d1> <d2> <d3> <d2> <d1> <d2>",
    "<d4> <d5> <d3> <d6>",
    "<d2>.<d1>.<d5>.<d4>",
    "<d3>.<d3>.<d2>.<d3>",
    "<d5>-<d4>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<w>-<w>-<w>-<w>-20<d2>",
    "<w>_<w>_<w>_v<d1>",
    "<w> at <w>.com <d1>",
    "<w>@<d1>.<d2>.<d1>",
    "<w> at <d1>.<d2>",
    "<u2><d2><k12>",
]
_NON_PII_CUES = [
    "Order no.",
    "invoice",
    "ISBN",
    "version",
    "commit",
    "checksum:",
    "total $",
    "id",
]
_ENDINGS = ["", ".", ", and more", " today.", '"', ")", "\nNext line"]
_UNITS = [" USD", "%", " people", " km"]
_FILLER_WORDS = (
    "the of and we see in was der und la de que note please here new from with report"
).split()


def generate_seed_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` sentences as ``text``, annotated with their PII ``spans``, if any."""
    rng = random.Random(seed)
    return create_local_df(
        spark, (_generate_sentence(rng) for _ in range(n_examples)), ANNOTATED_SCHEMA
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple]]:
    kind = rng.choice(list(_PII_TEMPLATES))
    unambiguous, ambiguous, cues = _PII_TEMPLATES[kind]
    template = rng.choice(
        _NON_PII_TEMPLATES if rng.random() < 0.3 else unambiguous + ambiguous * 2
    )
    is_pii = template in unambiguous or (template in ambiguous and rng.random() < 0.5)
    if is_pii:
        cue = rng.choice(cues) if template in ambiguous or rng.random() < 0.4 else ""
    else:
        cue = rng.choice(_NON_PII_CUES) if rng.random() < 0.4 else ""
    prefix = " ".join([*rng.sample(_FILLER_WORDS, rng.randrange(4)), cue]).strip()
    prefix += " " if prefix and prefix[-1] not in '"=$' else ""
    value = _fill_template(template, rng)
    suffix = rng.choice(_ENDINGS if is_pii else _ENDINGS * 2 + _UNITS)
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    value = re.sub(r"<([dxukmw])(\d*)>", fill_placeholder, template)
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    checksum = sum(digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[0::2]
    )
    return value.replace("<c>", str(-checksum % 10))
