select repo_id, side, ref,
       case when starts_with(ref, 'refs/heads/') then 'branch' else 'tag' end as kind,
       case when starts_with(ref, 'refs/heads/') then substr(ref, 12) else substr(ref, 11) end as name,
       object_id
from git_refs
where starts_with(ref, 'refs/heads/') or starts_with(ref, 'refs/tags/')
qualify row_number() over (partition by repo_id, side, ref order by seq) = 1
