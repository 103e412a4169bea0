"""Text clean-up, company-name normalisation and pseudonyms, all inside the JVM."""

import json
import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName

# French legal forms, in the order in which they are removed from a name.
LEGAL_FORMS = ("SARL", "SAS", "SA", "ET FILS", "EURL")

_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# No character beyond the first two Unicode planes decomposes into ASCII.
_MAX_FOLDABLE_CODE_POINT = 0x1FFFF


def strip(text: ColumnOrName) -> Column:
    """Remove surrounding white space, including the tabs and no-break spaces that ``trim`` keeps."""
    return F.regexp_replace(
        text, rf"^{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z", ""
    )


def is_blank(text: ColumnOrName) -> Column:
    """Whether a text holds nothing but white space."""
    return F.rlike(text, F.lit(rf"^{_WHITE_SPACE}*+\z"))


@cache
def _build_ascii_folding_map() -> str:
    """A JSON object giving, for each character that has one, the ASCII part of its NFKD form."""
    folds = {}
    for character in map(chr, range(0x80, _MAX_FOLDABLE_CODE_POINT + 1)):
        if unicodedata.decomposition(character):
            kept = "".join(
                filter(str.isascii, unicodedata.normalize("NFKD", character))
            )
            if kept:
                folds[character] = kept
    return json.dumps(folds, ensure_ascii=False, separators=(",", ":"))


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD and drop what isn't ASCII: accents go and ligatures are spelled out."""
    folds = F.from_json(F.lit(_build_ascii_folding_map()), "map<string,string>")
    pieces = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    folded = F.transform(
        pieces, lambda piece: F.when(piece < "\x80", piece).otherwise(folds[piece])
    )
    return F.array_join(folded, "")


def normalize_name(
    name: ColumnOrName,
    legal_forms: tuple[str, ...] = LEGAL_FORMS,
    whole_words: bool = False,
) -> Column:
    """Reduce a company name to a comparable form: no accents, case, dots or legal forms.

    A legal form is deleted with the one space before it, even where the word goes on, so
    'Dorval Sabrix' becomes 'DORVALBRIX'. With ``whole_words`` it must also end a word.
    """
    nothing = F.lit("")
    reduced = F.replace(F.upper(fold_to_ascii(name)), F.lit("."), nothing)
    for form in legal_forms:
        reduced = F.regexp_replace(
            reduced, re.escape(f" {form}") + (r"\b" if whole_words else ""), nothing
        )
    return F.trim(F.regexp_replace(reduced, f"{_WHITE_SPACE}+", " "))


def pseudonym(
    name: ColumnOrName, salt: str, prefix: str = "Salarie_", digits: int = 10
) -> Column:
    """Replace a person's name by the start of its salted SHA-256. Null stays null.

    Ten hex digits are 40 bits: ask for more once there are close to a million people.
    """
    digest = F.sha2(F.concat(F.lit(salt), name), 256)
    return F.concat(F.lit(prefix), F.substring(digest, 1, digits))
