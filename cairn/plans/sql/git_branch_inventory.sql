with r as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
b as (select distinct repo_id, substr(ref, 12) as branch from git_refs
      where side = 'source' and starts_with(ref, 'refs/heads/'))
select r.collection, r.project, r.repo_id, r.repo, b.branch from b join r using (repo_id)
