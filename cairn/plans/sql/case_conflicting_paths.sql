with p as (select distinct repo_id, branch, path, lower(path) as folded from git_items)
select repo_id, branch, path, folded, variants
from (select *, count(*) over (partition by repo_id, branch, folded) as variants from p) where variants > 1
