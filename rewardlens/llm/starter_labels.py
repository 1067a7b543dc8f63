"""Synthetic training data for use until hand-labelled data is available.

Real PII and real malicious URLs are difficult to collect and store. Both models use only surface
features of the text, so they can be trained on synthetic values in real-world formats.
"""

import random
import re
from string import ascii_lowercase, digits
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from rewardlens.llm.corpus import WORD_PATTERN, select_id_and_text
from rewardlens.llm.spans import ARROW_SPANS_TYPE

NUM_SENTENCES = 3_000
NUM_URLS = 8_000

# Template syntax: # is a digit, % one or two digits, ! two to four, * a hexadecimal digit, ~ a name
# and ^ a random alphanumeric string. <a|b> picks one alternative, and identical groups within a
# template all get the same choice.
_GAP, _DOT = "<-|.| |-| >", "<.|.|[.]|(.)|[dot]>"
_MAILBOX_TEMPLATE = "<~|~|~.~|~_~|~%|~.~%|~-~|~+~|~.~.~>"
PII_TEMPLATES = {
    "email": [
        f"{_MAILBOX_TEMPLATE}<@|@|[at]|(at)><~|~|~#|~.~|~-~>{_DOT}<com|org|net|co.uk>",
        f"{_MAILBOX_TEMPLATE}< [at] | (at) | @ >~<.|.| [dot] | (dot) ><com|org|de>",
        "~<[at]| (at) >~<.|[dot]><com|org|de>",
    ],
    "ip": [
        f"1%{_DOT}%{_DOT}<%|1%>{_DOT}<1%|%>",
        f"1%.%.<%|1%>{_DOT}<1%|%><||/2#|:!>",
        "<2###|fe8#>:<db#:|****:|>:<*|****|**:***|****:****:****>",
        "2###:****:****:<*|****>:****:***:****:****",
    ],
    "card": [
        "<4|5|6>###<| | |-|.>####<| | |-|.>####<| | |-|.>####",
        f"<4|6>###{_GAP}####{_GAP}####{_GAP}####{_GAP}#%",
        "3###<| |->######<| |->####<#|>",
    ],
    "phone": [
        f"<|+# |#->###{_GAP}###{_GAP}####",
        f"<|+% >(!)< | |>###<#|>{_GAP}####",
        f"<+%|0!>{_GAP}!{_GAP}###<#|>{_GAP}!",
        f"<0#|+## #>{_GAP}##{_GAP}##{_GAP}##{_GAP}##",
        f"0!{_GAP}!{_GAP}##!",
        "<+%##|0!|(0!)><-|/| >####!",
    ],
    # Hard negatives: values that resemble PII but are not.
    None: [
        "<#.#|v#.%|#.%.%|version #>",
        "<19##|20##|(20##)|19##-20##|%-%|###|%/%>",
        "<20##-0#-1#|1#/0#/20##|1#.0#.20##>< 1#:##:##| 1#:##|>",
        "<(%)|(%.#)|[%-%]|%(~)|%~|%.%~|%x!|!:%|%.#~-#>",
        "<$|€||>%<,###|,###,###|><.##|>",
        "<@~|~.~|~-~|~_~|(~)|[~]|[#]|~(s)|~/~|~#>",
        "<https://|http://www.|www.>~.<com|org></~|/~/%|>",
        '<~=|~: |~ = "|><****************|^^>',
        "<AKIAQ#ZT##MVB#RX|ISBN 978-#-##-######-#|No. ######|AB-####>",
    ],
}

_SITE_TEMPLATE = "<https|https|http>://<|www.|www.|blog.|m.|docs.|news.>"
_DOMAIN_TEMPLATE = "<|.~>.<com|com|org|net|de|fr|es|edu|io>"
_PAGE_TEMPLATE = (
    "<|/en|/de|/fr|/~|/20##/0#>/<|~|~-~-~|%|##%|####%><|/|.html|.php|.pdf>"
    "<||||?page=#|?id=###|?utm_source=~|?q=~&page=#>"
)
_SPAM_KEYWORDS = "ads|adult|bets|bonus|casino|crack|free|lottery|pills|poker|porn|spam|track|warez|xxx"
URL_TEMPLATES = {
    False: [f"{_SITE_TEMPLATE}<~|~|~|~~|~-~|~%>{_DOMAIN_TEMPLATE}{_PAGE_TEMPLATE}"],
    True: [
        f"{_SITE_TEMPLATE}<{_SPAM_KEYWORDS}>-~{_DOMAIN_TEMPLATE}{_PAGE_TEMPLATE}",
        f"{_SITE_TEMPLATE}~-<{_SPAM_KEYWORDS}><|%|-~>{_DOMAIN_TEMPLATE}{_PAGE_TEMPLATE}",
        f"{_SITE_TEMPLATE}^<|^>{_DOMAIN_TEMPLATE}{_PAGE_TEMPLATE}",
        f"{_SITE_TEMPLATE}<~%|~-~|~~>.<top|xyz|click|icu|loan>{_PAGE_TEMPLATE}",
        f"http://1%.%.1%.%<|:80##>{_PAGE_TEMPLATE}",
        f"https://<login|secure|verify>.~.com.~-~{_DOMAIN_TEMPLATE}/~/<signin|update>.php?session=^",
        f"{_SITE_TEMPLATE}~{_DOMAIN_TEMPLATE}/<click|r|go>?aff=####&sub=^&cid=^<|&to=^^>",
        f"{_SITE_TEMPLATE}~{_DOMAIN_TEMPLATE}/<~|^>/~<|_setup>.<exe|scr|apk>",
    ],
}

_SYLLABLES = (
    "ma ry jo nes bright well th st an er on tion news bbc k li po da wh ble".split()
)
_CONTEXT_WORDS = 12


def generate_labelled_sentences(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    num_sentences: int = NUM_SENTENCES,
    seed: int = 0,
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``, each with one synthetic value among corpus words.

    Context words come from anywhere in a hash-based sample of documents, at most a quarter of
    ``num_sentences`` in size. Words containing a digit, bracket or at sign are excluded, since they
    could be unlabelled PII. The result always has ``num_sentences`` rows: if the corpus has no
    usable words, synthetic ones are used instead.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    max_docs = max(num_sentences // 4, 1)
    sample_key = xxhash64(lit(seed), coalesce("doc_id", xxhash64("text")))
    # Downsample first so the single task that sorts the sample avoids a full top-k from every partition.
    downsampled = texts.filter(
        pmod(sample_key, max(texts.count() // (2 * max_docs), 1)) == 0
    )
    sample = downsampled.orderBy(sample_key, "text").limit(max_docs).toLocalIterator()
    contexts = [words for row in sample if (words := _sample_context_words(row.text))]

    rows = []
    for i in range(num_sentences):
        rng = random.Random(f"{seed} {i}")
        kind = rng.choice([*PII_TEMPLATES, None])
        value = render_template(rng.choice(PII_TEMPLATES[kind]), rng)
        value = rng.choice([value, value, value, value.title(), value.upper()])
        insert_at, punctuation = rng.randint(0, _CONTEXT_WORDS), rng.choice(
            ["", "", ".", ","]
        )
        words = (
            contexts[i % len(contexts)]
            if contexts
            else render_template("~ " * 9, rng).split()
        )
        prefix = "".join(f"{word} " for word in words[:insert_at])
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        rows.append(
            {
                "text": " ".join([prefix + value + punctuation, *words[insert_at:]]),
                "spans": spans,
            }
        )
    schema = pa.schema({"text": pa.string(), "spans": ARROW_SPANS_TYPE})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def generate_labelled_urls(
    spark: SparkSession, num_urls: int = NUM_URLS, seed: int = 0
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked``, nearly all on distinct hosts, with 25% blocked."""
    rng = random.Random(seed)
    blocked = [i % 4 == 0 for i in range(num_urls)]
    urls = [render_template(rng.choice(URL_TEMPLATES[label]), rng) for label in blocked]
    return spark.createDataFrame(pa.table({"url": urls, "blocked": blocked}))


def render_template(template: str, rng: random.Random) -> str:
    """Generate a random value from the template."""
    for group in dict.fromkeys(re.findall("<[^>]*>", template)):
        template = template.replace(group, rng.choice(group[1:-1].split("|")))
    placeholders = {
        "#": (digits, 1, 1),
        "%": (digits, 1, 2),
        "!": (digits, 2, 4),
        "*": (digits + "abcdef", 1, 1),
        "~": (_SYLLABLES, 1, 4),
        "^": (ascii_lowercase + 2 * digits, 9, 14),
    }

    def fill_placeholder(match: re.Match) -> str:
        alphabet, min_count, max_count = placeholders[match[0]]
        return "".join(rng.choices(alphabet, k=rng.randint(min_count, max_count)))

    return re.sub("[#%!*~^]", fill_placeholder, template)


def _sample_context_words(text: str) -> list[str]:
    """Drop PII-like words and return a window of the rest, starting at the lowest bigram hash."""
    words = [
        word
        for word in re.findall(WORD_PATTERN, text)
        if not re.search("[0-9@({[]", word)
    ]
    starts = range(max(len(words) - _CONTEXT_WORDS, 0) + 1)
    start = min(starts, key=lambda i: crc32(" ".join(words[i : i + 2]).encode()))
    return words[start : start + _CONTEXT_WORDS]
