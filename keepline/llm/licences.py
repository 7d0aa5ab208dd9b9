"""Licence scanning for file trees: each file declares its own licence or inherits it from the nearest licensed folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from keepline.llm.licence_matching import LicenceMatcher
from keepline.operators.joins import join_lookup
from keepline.sources.workspace import checkpoint, stage_table

UNRECOGNISED = "NOASSERTION"

# Matches LICENSE, COPYING.LESSER, LICENSE-MIT.txt or MIT-LICENSE, but not license.py.
LICENCE_FILE_NAME = r"(?i)\A([a-z0-9]+[-_])?(licen[cs]e|copying|unlicense)([-_][a-z]+|[-_.][0-9]+)*(\.(txt|md|rst|lesser|lib))?\z"

_FOLDER_KEYS = ["tree", "folder"]


def scan_licences(
    files: DataFrame,
    repo_col: str = "repository",
    path_col: str = "path",
    text_col: str = "text",
    keep: Sequence[str] = (),
    matcher: LicenceMatcher | None = None,
) -> DataFrame:
    """Detect or inherit a licence for each file.

    Returns the ``repo_col``, ``path_col`` and ``keep`` columns, plus ``licence``, ``similarity``, ``origin`` and
    ``stated_in``.

    ``origin`` is ``licence_file`` for a licence file itself, ``header`` for any other file that declares a licence,
    ``inherited`` if the licence comes from the nearest enclosing folder with a licence file, and otherwise ``none``,
    with the other result columns null. ``stated_in`` is the path of the file that declares the licence. A licence file
    that matches no template, even an empty one, gives ``NOASSERTION`` so that unknown terms are not mistaken for a
    parent folder's licence. If a folder has several licence files, the best match is used, with ties broken by path.

    Paths are split on ``/``, ignoring empty and ``.`` segments. Files with a null repository form a single tree. A file
    with a null path belongs to no folder, and a null text declares no licence. Texts are never truncated. Duplicate
    rows are preserved, empty input gives an empty result, and other columns are not read.

    Texts are read once and never shuffled. Ancestors are resolved per distinct folder, not per file.
    """
    parts = F.filter(split(path_col, "/"), lambda part: ~part.isin("", "."))
    match = (matcher or LicenceMatcher()).match(text_col)
    parsed = files.select(
        struct(repo_col, path_col, *keep),
        to_json(array(repo_col)),
        path_col,
        parts,
        match,
    )
    is_licence_file = coalesce(
        try_element_at("parts", lit(-1)).rlike(LICENCE_FILE_NAME), lit(False)
    )
    scanned = stage_table(
        parsed.toDF("file", "tree", "path", "parts", "stated").select(
            "file",
            "tree",
            F.hash("path").alias("path_hash"),
            expr(
                "array_join(slice(parts, 1, greatest(size(parts) - 1, 0)), '/')"
            ).alias("folder"),
            when(
                is_licence_file | isnotnull("stated.licence"),
                struct(
                    coalesce("stated.licence", lit(UNRECOGNISED)).alias("licence"),
                    "stated.similarity",
                    when(is_licence_file, "licence_file")
                    .otherwise("header")
                    .alias("origin"),
                    col("path").alias("stated_in"),
                ),
            ).alias("own"),
        )
    )
    joined = join_lookup(
        scanned,
        checkpoint(_resolve_inherited_licences(scanned)),
        _FOLDER_KEYS,
        spread_by="path_hash",
        how="left",
    )
    effective_licence = coalesce(
        "own", col("inherited").withField("origin", lit("inherited"))
    )
    origin = coalesce("found.origin", lit("none")).alias("origin")
    output_cols = [
        "file.*",
        "found.licence",
        "found.similarity",
        origin,
        "found.stated_in",
    ]
    return joined.withColumn("found", effective_licence).select(output_cols)


def _resolve_inherited_licences(scanned: DataFrame) -> DataFrame:
    """For each folder containing files, return the match from its own licence file or its nearest ancestor's."""
    sort_key = struct(
        -coalesce("own.similarity", lit(0.0)), "own.stated_in", "own.licence"
    )
    folder_licences = scanned.filter("own.origin = 'licence_file'").groupBy(
        "tree", col("folder").alias("ancestor")
    )
    folder_licences = checkpoint(
        folder_licences.agg(min_by("own", sort_key).alias("finding"))
    )

    depths = sequence(lit(0), size(split("folder", "/")))
    folders = (
        scanned.select(_FOLDER_KEYS)
        .dropna()
        .distinct()
        .withColumn("depth", explode(depths))
    )
    ancestors = folders.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    candidates = join_lookup(
        ancestors, folder_licences, ["tree", "ancestor"], spread_by="folder"
    )
    return candidates.groupBy(_FOLDER_KEYS).agg(
        max_by("finding", "depth").alias("inherited")
    )
