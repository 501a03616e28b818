"""Path expressions for Git ('/a/b.txt'), TFVC ('$/Project/a/b') and node ('P\\Area') paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column, sep: str = "/") -> Column:
    """Text after the last separator ('' for '/')."""
    return F.substring_index(path, sep, -1)


def folder_level(path: Column) -> Column:
    """Number of '/' in the path minus one: 0 for '/', 1 for '/a/b.txt'."""
    return (F.regexp_count(path, F.lit("/")) - 1).cast("bigint")


def git_parent(path: Column) -> Column:
    """Folder holding a Git item: text before the last '/', or '/' at top level; NULL for '/'."""
    before = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return F.when(path != "/", F.when(before == "", F.lit("/")).otherwise(before))


def tfvc_project_folder(path: Column) -> Column:
    """Segments between the project and the file name: '$/P/a/b/c.cs' gives 'a/b'."""
    segs = F.split(path, "/")
    return F.array_join(F.slice(segs, 3, F.greatest(F.size(segs) - 3, F.lit(0))), "/")


def proper_ancestors(path: Column, sep: str = "/") -> Column:
    """Every prefix of the path that ends just before a separator.

    '$/a/b/c' gives ['$', '$/a', '$/a/b']; a path without a separator gives [].
    These are exactly the P for which the path starts with P + sep.
    """
    segs = F.split(path, _regex_quote(sep))
    n = F.size(segs)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(segs, 1, i), sep)),
    ).otherwise(F.array().cast("array<string>"))


def self_and_ancestors(path: Column, sep: str = "\\") -> Column:
    """The path and each prefix up to a separator: 'A\\B\\C' gives ['A', 'A\\B', 'A\\B\\C']."""
    return F.concat(proper_ancestors(path, sep), F.array(path))


def git_folders(path: Column) -> Column:
    """Folders a Git file counts toward: '/' and each prefix ending before a '/'.

    '/a/b/c.txt' gives ['/', '/a', '/a/b'].
    """
    segs = F.split(path, "/")
    n = F.size(segs)
    inner = F.when(
        n > 2,
        F.transform(F.sequence(F.lit(2), n - 1), lambda i: F.array_join(F.slice(segs, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(F.lit("/")), inner)


def under_root(path: Column, root: str) -> Column:
    """The path is the root itself or lies below it at a segment boundary."""
    return (path == F.lit(root)) | path.startswith(root + "/")


def relative_to(path: Column, root: str) -> Column:
    """Path after the root, without its leading '/' ('' for the root)."""
    return F.regexp_replace(F.substring(path, len(root) + 1, 1 << 30), "^/", "")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
