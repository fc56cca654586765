"""Regular expressions that define how result text is read.

All are Java regular expressions, applied through the Column API so that Spark SQL's
string-literal escaping never touches them.
"""

# Line delimiter inside a result: backslash, any one character (also a line break), "br", backslash.
# The wildcard is deliberate: "\xbr\" splits like "\.br\", "\.BR\" does not.
DELIMITER = r"\\(?s:.)br\\"

# How comment lines are joined again after a split.
JOIN_TEXT = "\\.br\\"

# A "word character" is a letter or a digit of any script, or the underscore.
_WORD = r"[\p{L}\p{Nd}_]"
_WORD_START = rf"(?<!{_WORD})"
_WORD_END = rf"(?!{_WORD})"

# A word starting with "pos" / "neg", in any case.
POSITIVE = rf"(?i){_WORD_START}pos"
NEGATIVE = rf"(?i){_WORD_START}neg"

# An ASCII digit, at most one white-space character, ASCII letters, '/', ASCII letters.
UNIT = r"[0-9]\s?[a-zA-Z]+/[a-zA-Z]+"

# The same, capturing the unit itself (the letters around the slash).
UNIT_TEXT = r"[0-9]\s?([a-zA-Z]+/[a-zA-Z]+)"

# Negation words, on lower-cased text: "no", "not", or a word starting "non" / "undetect".
NEGATION = (
    rf"{_WORD_START}no{_WORD_END}|{_WORD_START}not{_WORD_END}"
    rf"|{_WORD_START}non|{_WORD_START}undetect"
)

# Every character a decimal digit of any script; true for the empty string.
DIGITS = r"\A\p{Nd}*\z"

# Text the JVM parses as a long or a double: up to 18 digits of any script with an
# optional sign, or a Java floating-point literal (decimal or hexadecimal, NaN, Infinity,
# optional f/d suffix) with optional control-or-blank padding.
NUMERIC = (
    r"\A([+-]?\p{Nd}{1,18}|[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)"
    r"([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r"[fFdD]?)[\x00-\x20]*)\z"
)

# Keywords, matched as substrings of the lower-cased text.
PRESENT = "present"
DETECT = "detect"

# Value classes in the order they are tried; the first that holds wins.
CLASSES = ["numeric", "posneg", "range", "unit", "other"]

# Result groups: a value alone, or a value followed by a comment.
RESULT_ONLY = "resultOnly"
RESULT_WITH_COMMENT = "resultWithComment"
RESULT_GROUPS = [RESULT_ONLY, RESULT_WITH_COMMENT]

# Batteries broken into their tests by default when building baskets.
DEFAULT_EXCLUDE = ["Electrolytes"]

# Batteries kept as one item when baskets are built from the allow list.
DEFAULT_ALLOW = [
    "CBC & Differential",
    "Complete Blood Count",
    "Arterial Gas Plus O2HB",
    "Susceptibility",
    "BLD CULT C&S Routine",
    "Urine C&S",
    "Calcium,Ionized Syringe",
    "Creatinine,Blood",
    "MRSA CULT Screen",
]
