"""The shared index every phenotype is learned from.

Building one labelled dataset per phenotype by censoring the whole tuple table
again and again would shuffle all tuples once per phenotype.  Instead the
index is built once:

* the **vocabulary** numbers every distinct feature name in UTF-8 byte order
  with a distributed range sort (no single-task window);
* the **patient table**, built only when needed, holds one row per patient: the sorted global ids and
  values of its features (the largest value of a repeated feature), the list
  of phenotypes whose anchors it carries, and its split side;
* per phenotype only a few driver-side numbers are kept: the global ids of its
  anchors that occur as features, its cohort size and its example count.

A phenotype's censored vocabulary is the global one minus its anchor ids, and
a feature's id within it is its global id minus the number of anchor ids below
it.  So each phenotype's dataset is a narrow, per-row array transform of the
patient table: no join and no shuffle per phenotype.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoanchor.functions.hashing import split_side
from phenoanchor.functions.vectors import stored_vectors, vector_struct
from phenoanchor.session import bounded_broadcast, materialize

# The vocabulary is broadcast into the tuple join only below this many names.
VOCABULARY_BROADCAST_ROWS = 2_000_000
# Patients are gathered in groups of about so many tuples, which take a task a few MB each.
TUPLES_PER_GROUP = 50_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_in_order(values: DataFrame, column: str, id_column: str, label: str = "ordered") -> DataFrame:
    """Number the distinct values of ``column`` 0..n-1 in ascending order, in parallel.

    The values are range-partitioned and sorted within partitions; each row
    gets its position inside its partition, and a per-partition offset (one
    row per partition, summed on a tiny table) turns that into a global rank.
    The tagged rows are written once so that both passes see the same layout.
    """
    tagged = materialize(
        values.repartitionByRange(column)
        .sortWithinPartitions(column)
        .select(
            column,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        label,
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    # One offset row per partition.
    return tagged.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + position).cast("int").alias(id_column)
    )


@dataclass
class PhenotypeInfo:
    """Driver-side facts about one catalog phenotype."""

    name: str
    anchor_ids: list[int] = field(default_factory=list)
    cohort: int = 0
    examples: int = 0
    size: int = 0
    cohort_by_side: dict[str, int] = field(default_factory=dict)
    anchor_only_by_side: dict[str, int] = field(default_factory=dict)

    def positives(self, side: str) -> int:
        """Labelled positives on one side: cohort patients keeping a non-anchor feature."""
        return self.cohort_by_side.get(side, 0) - self.anchor_only_by_side.get(side, 0)

    def negatives(self, side: str, patients_on_side: int) -> int:
        """Labelled negatives on one side: every patient outside the cohort."""
        return patients_on_side - self.cohort_by_side.get(side, 0) if self.cohort > 0 else 0

    @property
    def status(self) -> str:
        return "train" if self.cohort > 0 and self.examples > 0 else "empty"


def _int_array(ids: list[int]) -> Column:
    return F.array(*[F.lit(int(i)) for i in ids]).cast("array<int>")


def _anchors_below(gid: Column, anchors: Column) -> Column:
    """How many of the sorted anchor ids are below ``gid`` (which is not one of them).

    Found as the position of ``gid`` in the sorted union, a native array scan
    rather than a lambda call per anchor.
    """
    return (F.array_position(F.array_sort(F.concat(anchors, F.array(gid))), gid) - 1).cast("int")


def lengths_of(kept: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many entries each list has left, if those that are ``kept`` remain of lists with ``counts`` entries."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))


def patient_rows(tuples: pa.Table, names: pa.Array, anchors: np.ndarray, places: np.ndarray) -> pa.Table:
    """(patient_id, gids, values, positives): one row per patient of the ``tuples`` (patient_id, gid, value).

    A repeated feature keeps its largest value.  ``anchors`` are ascending global ids, each for the phenotype at the
    same place of ``places`` in ``names``; a patient's ``positives`` are those of its anchors, in the order of ``names``.
    """
    ids = tuples["patient_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    patient, gid = ids.indices.to_numpy().astype(np.int64), tuples["gid"].to_numpy()
    order = np.lexsort((tuples["value"].fill_null(-np.inf).to_numpy(), (patient << 32) + gid))
    patient, gid = patient[order], gid[order]
    last = np.append((patient[1:] != patient[:-1]) | (gid[1:] != gid[:-1]), True)
    patient, gid = patient[last], gid[last]

    def lists(owner: np.ndarray, items: pa.Array) -> pa.Array:
        counts = np.bincount(owner, minlength=len(ids.dictionary))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), items)

    first = np.searchsorted(anchors, gid)
    uses = np.searchsorted(anchors, gid, side="right") - first
    held = np.repeat(first, uses) + np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    owner, place = np.divmod(np.unique(np.repeat(patient, uses) * len(names) + places[held]), max(1, len(names)))
    return pa.table(
        {
            "patient_id": ids.dictionary,
            "gids": lists(patient, pa.array(gid)),
            "values": lists(patient, tuples["value"].combine_chunks().take(pa.array(order[last]))),
            "positives": lists(owner, names.take(pa.array(place))),
        }
    )


def cohort_batch(cohort: pa.RecordBatch, names: pa.Array, anchors: np.ndarray, size: int) -> pa.RecordBatch:
    """(phenotype, patient_id, side, gids, values) without the entries that are anchors of the row's phenotype.

    ``anchors`` has, ascending, each anchor's global id plus ``size`` times the place of its phenotype in ``names``.
    """
    gids, values = cohort.column("gids"), cohort.column("values").flatten()
    counts, ids = gids.value_lengths().to_numpy(), gids.flatten()
    place = pc.index_in(cohort.column("phenotype"), value_set=names).to_numpy().astype(np.int64)
    keys = np.repeat(place * size, counts) + ids.to_numpy()
    kept = np.append(anchors, -1)[np.searchsorted(anchors, keys)] != keys
    offsets = pa.array(np.append(0, np.cumsum(lengths_of(kept, counts))), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, column.filter(pa.array(kept))) for column in (ids, values)]
    return pa.RecordBatch.from_arrays([*cohort.columns[:3], *lists], cohort.schema.names)


def labeled_batch(patients: pa.RecordBatch, name: str, anchors: np.ndarray, size: int) -> pa.RecordBatch:
    """One phenotype's rows of :meth:`PhenotypeIndex.labeled`, for a batch of the patient table.

    ``anchors`` are the ascending global ids of its anchors, and ``size`` is that of its vocabulary.
    """
    gids, positives = patients.column("gids"), patients.column("positives")
    ids, values = gids.flatten().to_numpy(), patients.column("values").flatten()
    counts = gids.value_lengths().to_numpy()
    below = np.searchsorted(anchors, ids)
    kept = np.append(anchors, -1)[below] != ids
    indices = (ids - below).astype(np.int32)
    if not kept.all():
        counts = lengths_of(kept, counts)
        indices, values = indices[kept], values.filter(pa.array(kept))
    cohort = np.repeat(np.arange(len(positives)), positives.value_lengths().to_numpy())
    labels = np.zeros(len(counts))
    labels[cohort[pc.equal(positives.flatten(), name).to_numpy(zero_copy_only=False)]] = 1.0
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    rows = pa.RecordBatch.from_pydict(
        {
            "phenotype": pa.repeat(pa.scalar(name), len(counts)),
            "patient_id": patients.column("patient_id"),
            "label": labels,
            "side": patients.column("side"),
            "size": pa.repeat(pa.scalar(size, pa.int32()), len(counts)),
            "indices": pa.ListArray.from_arrays(offsets, pa.array(indices)),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
    )
    return rows if counts.all() else rows.filter(pa.array(counts > 0))


class PhenotypeIndex:
    """Vocabulary, per-patient vectors and per-phenotype facts for one feature table."""

    def __init__(self, features: DataFrame, catalog: DataFrame, seed: int = 42):
        self.features = features
        self.catalog = catalog
        self.seed = seed
        self.vocabulary = materialize(
            number_in_order(features.select("feature").distinct(), "feature", "gid", "names"), "vocabulary"
        )
        self.vocab_size = self.vocabulary.count()
        self._facts = self._phenotype_facts()

    @cached_property
    def patients(self) -> DataFrame:
        """The patient table, built when something first needs whole patients."""
        return self._patient_table()

    @cached_property
    def n_by_side(self) -> dict[str, int]:
        """Patients on each side of the split."""
        sides = {r["side"]: int(r["count"]) for r in self.patients.groupBy("side").count().collect()}
        return {side: sides.get(side, 0) for side in ("train", "test")}

    @property
    def n_patients(self) -> int:
        return sum(self.n_by_side.values())

    @cached_property
    def infos(self) -> dict[str, PhenotypeInfo]:
        """Every catalog phenotype with its cohort counted."""
        self._count_cohorts()
        return self._facts

    # ----------------------------------------------------------------- build
    def _phenotype_facts(self) -> dict[str, PhenotypeInfo]:
        names = [r["phenotype"] for r in self.catalog.select("phenotype").distinct().collect()]
        infos = {name: PhenotypeInfo(name) for name in names}
        hits = (
            bounded_broadcast(self.catalog)
            .join(self.vocabulary, F.col("anchor") == F.col("feature"))
            .select("phenotype", "gid")
            .distinct()
            .collect()
        )
        for row in hits:
            infos[row["phenotype"]].anchor_ids.append(int(row["gid"]))
        for info in infos.values():
            info.anchor_ids.sort()
            info.size = self.vocab_size - len(info.anchor_ids)
        return infos

    def _patient_table(self) -> DataFrame:
        names = self.names()
        pairs = sorted((gid, place) for place, name in enumerate(names) for gid in self._facts[name].anchor_ids)
        anchors, places = np.array(pairs, np.int64).reshape(-1, 2).T
        phenotypes = pa.array(names, pa.string())
        groups = max(1, self.features.count() // TUPLES_PER_GROUP)
        tuples = self.features.join(bounded_broadcast(self.vocabulary, VOCABULARY_BROADCAST_ROWS), "feature").select(
            F.pmod(F.xxhash64("patient_id"), F.lit(groups)).cast("int").alias("part"), "patient_id", "gid", "value"
        )

        def gather(group: pa.Table) -> pa.Table:
            return patient_rows(group, phenotypes, anchors, places)

        table = tuples.groupBy("part").applyInArrow(
            gather, "patient_id string, gids array<int>, values array<double>, positives array<string>"
        )
        side = split_side(F.col("patient_id"), self.seed).alias("side")
        return materialize(table.select("patient_id", side, "gids", "values", "positives"), "patients")

    def _count_cohorts(self) -> None:
        """Cohort, example and per-side counts for every phenotype, from two small aggregations."""
        sizes = self.patients.select(F.explode("positives").alias("phenotype"), "side").groupBy("phenotype", "side").count()
        for row in sizes.collect():
            info = self._facts[row["phenotype"]]
            info.cohort_by_side[row["side"]] = int(row["count"])
            info.cohort += int(row["count"])
        anchors = self.spark.createDataFrame(
            [(i.name, i.anchor_ids) for i in self._facts.values() if i.cohort > 0],
            "phenotype string, anchor_ids array<int>",
        )
        most = max((len(i.anchor_ids) for i in self._facts.values()), default=0)
        only_anchors = (
            self.patients.where(F.size("gids") <= most)  # others have more features than any phenotype has anchors
            .select(F.explode("positives").alias("phenotype"), "side", "gids")
            .join(F.broadcast(anchors), "phenotype")  # one row per phenotype
            .where(F.size(F.array_except("gids", "anchor_ids")) == 0)
            .groupBy("phenotype", "side")
            .count()
        )
        for row in only_anchors.collect():
            self._facts[row["phenotype"]].anchor_only_by_side[row["side"]] = int(row["count"])
        for info in self._facts.values():
            removed = sum(info.anchor_only_by_side.values())
            info.examples = self.n_patients - removed if info.cohort > 0 else 0

    # ----------------------------------------------------------------- views
    @property
    def spark(self):
        return self.features.sparkSession

    def names(self) -> list[str]:
        return sorted(self._facts, key=lambda n: n.encode("utf-8"))

    @staticmethod
    def global_id(info: PhenotypeInfo, local_id: int) -> int:
        """The global vocabulary id of a phenotype's censored feature id."""
        gid = local_id
        for anchor in info.anchor_ids:
            if anchor <= gid:
                gid += 1
            else:
                break
        return gid

    def learnable(self, names: list[str] | None = None) -> list[PhenotypeInfo]:
        """Phenotypes with a non-empty cohort, optionally restricted to ``names``."""
        chosen = self.names() if names is None else names
        return [self.infos[n] for n in chosen if self.infos[n].cohort > 0]

    def _anchored(self, names: list[str] | None = None) -> list[PhenotypeInfo]:
        """The phenotypes of :meth:`learnable`, told by their anchors alone: one that is a feature has patients."""
        return [self._facts[n] for n in (self.names() if names is None else names) if self._facts[n].anchor_ids]

    def _specs(self, infos: list[PhenotypeInfo]) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(i.name).alias("name"),
                    _int_array(i.anchor_ids).alias("anchors"),
                    F.lit(i.size).alias("size"),
                )
                for i in infos
            ]
        )

    def vocabulary_of(self, names: list[str] | None = None, with_gid: bool = False) -> DataFrame:
        """(phenotype, feature, feature_id): each learnable phenotype's censored vocabulary.

        ``with_gid`` adds the global id of each feature.
        """
        infos = self._anchored(names)
        extra = ["gid"] if with_gid else []
        if not infos:
            schema = "phenotype string, feature string, feature_id int" + (", gid int" if with_gid else "")
            return self.spark.createDataFrame([], schema)
        ph = F.col("ph")
        rows = self.vocabulary.select("feature", "gid", F.explode(self._specs(infos)).alias("ph"))
        return rows.where(~F.array_contains(ph["anchors"], F.col("gid"))).select(
            ph["name"].alias("phenotype"),
            "feature",
            (F.col("gid") - _anchors_below(F.col("gid"), ph["anchors"])).alias("feature_id"),
            *extra,
        )

    def training_counts(self, names: list[str] | None = None) -> DataFrame:
        """Per learnable phenotype and vocabulary feature, training-side class counts.

        (phenotype, gid, feature_id, feature, pos, neg, pos_with, neg_with): ``pos``
        and ``neg`` are the phenotype's labelled training positives and
        negatives, ``pos_with`` and ``neg_with`` those having the feature.
        Holders of a feature are counted once over all patients; only the
        positives are counted per phenotype.  Every training patient holding a
        feature that is not an anchor of the phenotype is labelled for it, so
        its negatives holding the feature are the holders minus the positives.
        """
        train = self.patients.where(F.col("side") == "train")
        holders = train.select(F.explode("gids").alias("gid")).groupBy("gid").agg(F.count("*").alias("with"))
        pos_with = (
            train.select(F.explode("positives").alias("phenotype"), "gids")
            .select("phenotype", F.explode("gids").alias("gid"))
            .groupBy("phenotype", "gid")
            .agg(F.count("*").alias("pos_with"))
        )
        n_train = self.n_by_side["train"]
        totals = self.spark.createDataFrame(
            [(i.name, i.positives("train"), i.negatives("train", n_train)) for i in self.learnable(names)],
            "phenotype string, pos bigint, neg bigint",
        )
        zero = F.lit(0)
        return (
            self.vocabulary_of(names, with_gid=True)
            .join(holders, "gid", "left")
            .join(pos_with, ["phenotype", "gid"], "left")
            .join(F.broadcast(totals), "phenotype")  # one row per phenotype
            .select(
                "phenotype",
                "gid",
                "feature_id",
                "feature",
                "pos",
                "neg",
                F.coalesce("pos_with", zero).alias("pos_with"),
                (F.coalesce("with", zero) - F.coalesce("pos_with", zero)).alias("neg_with"),
            )
        )


    def censored(self, encode: bool = False, names: list[str] | None = None) -> DataFrame:
        """Every tuple (repeats kept) once per learnable phenotype it is not an anchor of.

        With ``encode`` the feature name is replaced by its id in that
        phenotype's vocabulary: (phenotype, patient_id, feature_id, value).
        """
        infos = self._anchored(names)
        cols = "phenotype string, patient_id string, " + ("feature_id int" if encode else "feature string")
        if not infos:
            return self.spark.createDataFrame([], cols + ", value double")
        # Anchors and ids are settled once for each name, so a tuple only looks its name up.
        uses = self.vocabulary_of(names).groupBy("feature").agg(
            F.collect_list(F.struct("phenotype", *(["feature_id"] if encode else []))).alias("uses")
        )
        rows = self.features.join(bounded_broadcast(uses, VOCABULARY_BROADCAST_ROWS // len(infos)), "feature")
        key = F.col("use.feature_id") if encode else F.col("feature")
        return rows.select("patient_id", "feature", "value", F.explode("uses").alias("use")).select(
            "use.phenotype", "patient_id", key, "value"
        )

    def labeled(self, names: list[str] | None = None, side: str | None = None) -> DataFrame:
        """(phenotype, patient_id, label, side, size, indices, values) for learnable phenotypes.

        A patient appears for a phenotype when at least one of its features is
        not one of that phenotype's anchors; the label is 1.0 when it carries
        one of them.  ``side`` keeps only 'train' or 'test' patients, before the
        per-phenotype expansion.
        """
        infos = self.learnable(names)
        schema = (
            "phenotype string, patient_id string, label double, side string, size int, "
            "indices array<int>, values array<double>"
        )
        if not infos:
            return self.spark.createDataFrame([], schema)
        patients = self.patients if side is None else self.patients.where(F.col("side") == side)
        specs = [(i.name, np.array(i.anchor_ids, np.int32), i.size) for i in infos]

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, anchors, size in specs:
                    yield labeled_batch(batch, name, anchors, size)

        return patients.select("patient_id", "side", "positives", "gids", "values").mapInArrow(expand, schema)

    @cached_property
    def _shared_vectors(self) -> DataFrame:
        """(patient_id, side, positives, features): every patient's ML vector over the whole vocabulary."""
        vector = vector_struct(self.vocab_size, F.col("gids"), F.col("values"))
        return stored_vectors(
            self.patients.select("patient_id", "side", "positives", vector.alias("features")), "features", "vectors"
        )

    @cached_property
    def _cohort_vectors(self) -> DataFrame:
        """(phenotype, patient_id, side, features): cohort patients' ML vectors without the phenotype's anchors.

        Sorted by phenotype, so that reading one phenotype skips most of the files.
        """
        rows = self.patients.select(F.explode("positives").alias("phenotype"), "patient_id", "side", "gids", "values")
        # Anchors are cut after the sort, since a sort by range computes its input twice.
        ordered = rows.repartitionByRange("phenotype", "patient_id").sortWithinPartitions("phenotype")
        infos, size = self.learnable(), self.vocab_size
        names = pa.array([i.name for i in infos], pa.string())
        anchors = np.array([n * size + gid for n, i in enumerate(infos) for gid in i.anchor_ids], np.int64)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield cohort_batch(batch, names, anchors, size)

        kept = ordered.mapInArrow(cut, rows.schema).where(F.size("gids") > 0)
        vector = vector_struct(size, F.col("gids"), F.col("values"))
        return stored_vectors(
            kept.select("phenotype", "patient_id", "side", vector.alias("features")), "features", "cohort-vectors"
        )

    def build_vectors(self) -> None:
        """Write the vectors that :meth:`examples` reads, once for all phenotypes."""
        _ = self._shared_vectors, self._cohort_vectors

    @contextmanager
    def vectors_at_hand(self) -> Iterator[None]:
        """Keep the patients' vectors in memory, or on local disk, while many phenotypes read them."""
        self._shared_vectors.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self._shared_vectors.unpersist()

    def examples(self, info: PhenotypeInfo) -> DataFrame:
        """(patient_id, side, label, features) of one phenotype, with ML vectors over the whole vocabulary.

        A patient outside the cohort has none of the anchors, so its vector is
        the same for every phenotype.  The anchors' columns are empty.
        """
        others = self._shared_vectors.where(~F.array_contains("positives", info.name))
        cohort = self._cohort_vectors.where(F.col("phenotype") == info.name)
        return others.select("patient_id", "side", F.lit(0.0).alias("label"), "features").unionByName(
            cohort.select("patient_id", "side", F.lit(1.0).alias("label"), "features")
        )

    def labels(self, names: list[str] | None = None) -> DataFrame:
        """(phenotype, patient_id, label, side): the rows of :meth:`labeled` without their vectors.

        A patient is kept when some feature is not one of the phenotype's
        anchors, tested with one native set difference per row.
        """
        infos = self.learnable(names)
        if not infos:
            return self.spark.createDataFrame([], "phenotype string, patient_id string, label double, side string")
        ph = F.col("ph")
        rows = self.patients.select("patient_id", "side", "positives", "gids", F.explode(self._specs(infos)).alias("ph"))
        return rows.where(F.size(F.array_except("gids", ph["anchors"])) > 0).select(
            ph["name"].alias("phenotype"),
            "patient_id",
            F.when(F.array_contains("positives", ph["name"]), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
            "side",
        )

    def status_rows(self) -> DataFrame:
        """(phenotype, cohort, examples, status) for every catalog phenotype."""
        return self.spark.createDataFrame(
            [(i.name, i.cohort, i.examples, i.status) for i in self.infos.values()],
            "phenotype string, cohort bigint, examples bigint, status string",
        )

    def cohort(self) -> DataFrame:
        """(phenotype, patient_id) for every anchor-positive patient."""
        return self.patients.select(F.explode("positives").alias("phenotype"), "patient_id")

    def label_export(self) -> DataFrame:
        """(phenotype, patient_id, 0/1) for every catalog phenotype and every patient with a tuple."""
        names = F.array(*[F.lit(n) for n in self.names()])
        return self.patients.select("patient_id", "positives", F.explode(names).alias("phenotype")).select(
            "phenotype",
            "patient_id",
            F.array_contains("positives", F.col("phenotype")).cast("int").alias("label"),
        )


def _labeled_ctes() -> str:
    from phenoanchor.functions.hashing import TRAIN_BOUND
    from phenoanchor.operators.anchors import ANCHOR_CATALOG_SQL
    from phenoanchor.operators.features import FEATURE_UNION_SQL

    return f"""
f AS ({FEATURE_UNION_SQL}),
c AS ({ANCHOR_CATALOG_SQL}),
co AS (SELECT DISTINCT c.phenotype, f.patient_id FROM f JOIN c ON f.feature = c.anchor),
lp AS (SELECT DISTINCT phenotype FROM co),
cen AS (SELECT lp.phenotype, f.patient_id, f.feature, f.value FROM lp CROSS JOIN f
        WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.phenotype = lp.phenotype AND c.anchor = f.feature)),
lab AS (SELECT DISTINCT cen.phenotype, cen.patient_id,
               CASE WHEN co.patient_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS label
        FROM cen LEFT JOIN co USING (phenotype, patient_id)),
voc AS (SELECT phenotype, feature,
               CAST(row_number() OVER (PARTITION BY phenotype ORDER BY feature) - 1 AS INTEGER) AS feature_id
        FROM (SELECT DISTINCT phenotype, feature FROM cen) d),
enc AS (SELECT cen.phenotype, cen.patient_id, voc.feature_id, cen.value FROM cen JOIN voc USING (phenotype, feature)),
ent AS (SELECT phenotype, patient_id, feature_id, max(value) AS value FROM enc GROUP BY phenotype, patient_id, feature_id),
vec AS (SELECT phenotype, patient_id, list(feature_id ORDER BY feature_id) AS indices,
               list(value ORDER BY feature_id) AS "values"
        FROM ent GROUP BY phenotype, patient_id),
vs AS (SELECT phenotype, CAST(count(*) AS INTEGER) AS size FROM voc GROUP BY phenotype),
sp AS (SELECT *, CASE WHEN substr(md5('42:' || patient_id), 1, 4) < '{TRAIN_BOUND}' THEN 'train' ELSE 'test' END AS side
       FROM lab),
st AS (SELECT p.phenotype, CAST(coalesce(cs.n, 0) AS BIGINT) AS cohort, CAST(coalesce(ex.n, 0) AS BIGINT) AS examples,
              CASE WHEN coalesce(cs.n, 0) = 0 OR coalesce(ex.n, 0) = 0 THEN 'empty' ELSE 'train' END AS status
       FROM (SELECT DISTINCT phenotype FROM c) p
       LEFT JOIN (SELECT phenotype, count(*) AS n FROM co GROUP BY phenotype) cs USING (phenotype)
       LEFT JOIN (SELECT phenotype, count(*) AS n FROM lab GROUP BY phenotype) ex USING (phenotype))
"""


LABELED_CTES = _labeled_ctes()

COHORT_STATUS_SQL = f"WITH {LABELED_CTES} SELECT phenotype, cohort, examples, status FROM st"

LABEL_EXPORT_SQL = f"""WITH {LABELED_CTES}
SELECT p.phenotype, pt.patient_id, CAST(CASE WHEN co.patient_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM (SELECT DISTINCT phenotype FROM c) p CROSS JOIN (SELECT DISTINCT patient_id FROM f) pt
LEFT JOIN co ON co.phenotype = p.phenotype AND co.patient_id = pt.patient_id
"""

ANCHOR_CENSOR_SQL = f"WITH {LABELED_CTES} SELECT phenotype, patient_id, feature, value FROM cen"

FEATURE_ENCODE_SQL = f"WITH {LABELED_CTES} SELECT phenotype, patient_id, feature_id, value FROM enc"

ANCHOR_LABELS_SQL = f"WITH {LABELED_CTES} SELECT phenotype, patient_id, label FROM lab"

FEATURE_VOCABULARY_SQL = f"WITH {LABELED_CTES} SELECT phenotype, feature, feature_id FROM voc"

SPARSE_VECTORS_SQL = f"""WITH {LABELED_CTES}
SELECT vec.phenotype, vec.patient_id, vs.size, vec.indices, vec."values" FROM vec JOIN vs USING (phenotype)
"""

LABELED_DATASET_SQL = f"""WITH {LABELED_CTES}
SELECT vec.phenotype, vec.patient_id, lab.label, vs.size, vec.indices, vec."values"
FROM vec JOIN lab USING (phenotype, patient_id) JOIN vs USING (phenotype)
"""
