"""Language of texts by Bayesian fusion of the text, its declared language and where it comes from.

A text's likelihood under a language comes from runs of three bytes, counted over all
labelled documents. The declared language counts as a witness that is right as often as
it agrees with the texts. The prior of a language on a host is smoothed towards that of
its domain, this towards that of the address suffix, and this towards the whole corpus;
all are grouped counts of the first decisions. ``und`` is text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import map_texts, stored
from eventide.llm.words import slices, utf8

BITS = 16
#: Weight of the text's log likelihood, since neighbouring runs are not independent.
TEXT_WEIGHT = 0.2
#: Decisions that a smoothed level counts for.
STRENGTH = 10.0
#: Mean of a language's own natural logarithm over all runs, were they all equally likely.
UNKNOWN = -BITS * np.log(2)
#: Two-letter codes of the languages that also have three-letter ones.
SHORT = dict(pair.split(":") for pair in """aar:aa abk:ab afr:af aka:ak alb:sq amh:am ara:ar arg:an arm:hy asm:as ava:av ave:ae aym:ay aze:az bak:ba bam:bm
baq:eu bel:be ben:bn bih:bh bis:bi bod:bo bos:bs bre:br bul:bg bur:my cat:ca ces:cs cha:ch che:ce chi:zh chu:cu
chv:cv cor:kw cos:co cre:cr cym:cy cze:cs dan:da deu:de div:dv dut:nl dzo:dz ell:el eng:en epo:eo est:et eus:eu
ewe:ee fao:fo fas:fa fij:fj fin:fi fra:fr fre:fr fry:fy ful:ff geo:ka ger:de gla:gd gle:ga glg:gl glv:gv gre:el
grn:gn guj:gu hat:ht hau:ha heb:he her:hz hin:hi hmo:ho hrv:hr hun:hu hye:hy ibo:ig ice:is ido:io iii:ii iku:iu
ile:ie ina:ia ind:id ipk:ik isl:is ita:it jav:jv jpn:ja kal:kl kan:kn kas:ks kat:ka kau:kr kaz:kk khm:km kik:ki
kin:rw kir:ky kom:kv kon:kg kor:ko kua:kj kur:ku lao:lo lat:la lav:lv lim:li lin:ln lit:lt ltz:lb lub:lu lug:lg
mac:mk mah:mh mal:ml mao:mi mar:mr may:ms mkd:mk mlg:mg mlt:mt mol:mo mon:mn mri:mi msa:ms mya:my nau:na nav:nv
nbl:nr nde:nd ndo:ng nep:ne nld:nl nno:nn nob:nb nor:no nya:ny oci:oc oji:oj ori:or orm:om oss:os pan:pa per:fa
pli:pi pol:pl por:pt pus:ps que:qu roh:rm ron:ro rum:ro run:rn rus:ru sag:sg san:sa sin:si slk:sk slo:sk slv:sl
sme:se smo:sm sna:sn snd:sd som:so sot:st spa:es sqi:sq srd:sc srp:sr ssw:ss sun:su swa:sw swe:sv tah:ty tam:ta
tat:tt tel:te tgk:tg tgl:tl tha:th tib:bo tir:ti ton:to tsn:tn tso:ts tuk:tk tur:tr twi:tw uig:ug ukr:uk urd:ur
uzb:uz ven:ve vie:vi vol:vo wel:cy wln:wa wol:wo xho:xh yid:yi yor:yo zha:za zho:zh zul:zu""".split())
#: Codes that name no language: uncoded, several, undetermined and none.
NO_LANGUAGE = ("mis", "mul", "und", "zxx")

_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def runs_of_three(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each run of three bytes in all texts, letters in small and the rest as spaces; bounds of texts."""
    data, bounds = utf8(texts)
    x = _LETTER[data]
    codes = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    return codes, bounds


def declared_code(declared: Column) -> Column:
    """The language code that a declaration such as ``en-GB`` or ``ceb`` begins with, or null; of two letters where there is one."""
    code = F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    short = F.create_map(*(F.lit(x) for pair in SHORT.items() for x in pair))
    return F.when(~code.isin("", *NO_LANGUAGE), F.coalesce(F.try_element_at(short, code), code))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text", 1 << 20):
        codes, bounds = runs_of_three(batch["text"])
        languages = np.array(batch["code"].to_pylist())
        for language in np.unique(languages):
            at = np.flatnonzero(languages == language)
            mine = np.concatenate([codes[bounds[k]:max(bounds[k], bounds[k + 1] - 2)] for k in at])
            totals[language] = totals.get(language, 0) + np.bincount(mine, minlength=1 << BITS)
    for language, count in totals.items():
        run = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(run)), pa.array(run, pa.int32()),
                                          pa.array(count[run], pa.int64())], ["code", "run", "n"])


def text_model(labelled: DataFrame) -> dict[str, np.ndarray]:
    """For each language ``code``, the log probability of each run of three bytes in its texts.

    At most 65,536 runs for each declared language come to the driver, whatever the size of the corpus.
    """
    labelled = labelled.select("code", "text").where("code is not null and text is not null")
    counts = (map_texts(labelled, _count, "code string, run int, n long").groupBy("code", "run").agg(F.sum("n").alias("n")).toArrow())
    codes = np.array(counts["code"].to_pylist(), dtype=object)
    model = {}
    for code in sorted(set(codes)):
        mine = codes == code
        n = np.full(1 << BITS, 0.05)
        n[counts["run"].to_numpy()[mine]] += counts["n"].to_numpy()[mine]
        model[code] = np.log(n / n.sum())
    return model


def _likelihoods(model: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        tables = [*model.values(), np.full(1 << BITS, UNKNOWN)]
        for batch in slices(batches, "text", 1 << 20):
            codes, bounds = runs_of_three(batch["text"])
            begins = np.minimum(bounds[:-1], len(codes))
            ends = np.minimum(np.maximum(begins, bounds[1:] - 2), len(codes))
            fits = []
            for table in tables:
                sums = np.concatenate([[0.0], np.cumsum(table[codes])])
                fits.append(TEXT_WEIGHT * (sums[ends] - sums[begins]))
            rest = [batch[name] for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(list(np.stack(fits, 1)), pa.list_(pa.float64()))],
                                             [*(n for n in batch.schema.names if n != "text"), "fits"])
    return run


def host_priors(decided: DataFrame, n: int) -> DataFrame:
    """``host`` and its ``prior`` over ``n`` languages, from rows of ``host`` and decision ``best`` (from 0)."""
    label = lambda labels: F.regexp_extract("host", rf"((?:[^.]*\.){{0,{labels - 1}}}[^.]*)$", 1)
    hosts = (decided.groupBy("host").agg(F.array(*(F.count_if(F.col("best") == k) for k in range(n))).alias("counts"))
             .withColumn("domain", label(2)).withColumn("suffix", label(1)))
    sums = lambda: F.array(*(F.sum(F.col("counts")[k]) for k in range(n)))
    smooth = lambda counts, above: F.zip_with(counts, above, lambda c, p: (c + STRENGTH * p) / (
        F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b) + STRENGTH))
    everywhere = hosts.agg(sums()).first()[0]
    total = sum(x or 0 for x in everywhere)
    top = F.array(*(F.lit(((x or 0) + 1.0) / (total + n)) for x in everywhere))
    suffixes = hosts.groupBy("suffix").agg(sums().alias("s")).select("suffix", smooth("s", top).alias("p"))
    domains = (hosts.groupBy("suffix", "domain").agg(sums().alias("s")).join(suffixes, "suffix")
               .select("domain", smooth("s", "p").alias("p")))
    return hosts.join(domains, "domain").select("host", smooth("counts", "p").alias("prior"))


def identify(records: DataFrame, model: dict[str, np.ndarray], least: float = 0.5) -> DataFrame:
    """Adds ``language``, its posterior ``probability`` and ``kept`` to ``records``, whose text it drops.

    ``records`` has ``text``, ``declared`` (a language tag or null) and ``host`` (or null).
    ``kept`` is false for ``und`` and for probabilities under ``least``. Texts under three
    bytes, null ones included, say nothing themselves: the other evidence decides, or
    ``und`` if nothing is declared. With an empty ``model`` no text can be judged: all are
    ``und``, and all are kept. Other columns come back unchanged, but for those named like an added one.
    """
    codes = [*model, "und"]
    n = len(codes)
    others = [c for c in records.columns if c not in ("text", "declared", "host", "language", "probability", "kept")]
    rows = records.select(F.struct(*others).alias("row"), "text", "declared", "host")
    evidence = rows.select("row", "text", declared_code(F.col("declared")).alias("said"), F.coalesce("host", F.lit("")).alias("host"))
    seen = stored(map_texts(evidence, _likelihoods(model), f"row {rows.schema['row'].dataType.simpleString()}, "
                            "said string, host string, fits array<double>"), "language-evidence")
    names = F.array(*map(F.lit, codes))
    first = lambda scores: (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    empty = F.forall("fits", lambda x: x == 0)
    seen = seen.withColumn("best", F.when(~empty, first(F.col("fits"))))
    right = seen.where("said is not null and best is not null").agg(F.avg((names[F.col("best")] == F.col("said")).cast("int"))).first()[0]
    right = min(max(right or 0.5, 0.5), 0.99)
    witness = F.transform(names, lambda c: F.when(F.col("said").isNull() | ~F.array_contains(names, F.col("said")), 0.0)
                          .when(c == F.col("said"), float(np.log(right))).otherwise(float(np.log((1 - right) / max(n - 1, 1)))))
    joined = seen.join(host_priors(seen, n), "host")
    total = F.zip_with(F.zip_with("fits", witness, lambda a, b: a + b), "prior", lambda a, b: a + F.log(b))
    joined = joined.withColumn("total", total).withColumn("place", F.when(empty & F.col("said").isNull(), n - 1).otherwise(first(F.col("total"))))
    chance = 1 / F.aggregate(F.transform("total", lambda x: F.exp(F.least(x - F.col("total")[F.col("place")], F.lit(700.0)))), F.lit(0.0), lambda a, b: a + b)
    return (joined.select("row", names[F.col("place")].alias("language"), chance.alias("probability"))
            .select("row.*", "language", "probability")
            .withColumn("kept", F.lit(not model) | ((F.col("language") != "und") & (F.col("probability") >= least))))
