"""Server URL features: host, collection, kind of server, Git remote prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_trailing_slashes(url: Column) -> Column:
    return F.regexp_replace(url, "/+$", "")


def url_host(url: Column) -> Column:
    """Host of a URL without port."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)", 1)


def last_url_segment(url: Column) -> Column:
    """Collection (on-premises server) or organisation (cloud service) named by a URL."""
    return F.substring_index(without_trailing_slashes(url), "/", -1)


def server_kind(url: Column, cloud_host: str) -> Column:
    return F.when(url.contains(cloud_host), F.lit("organization")).otherwise(F.lit("collection"))


def git_remote_prefix(url: Column, project: Column) -> Column:
    """'{url without scheme}/{project}/_git/'; users append the repository name."""
    bare = F.regexp_replace(without_trailing_slashes(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    return F.concat(bare, F.lit("/"), project, F.lit("/_git/"))
