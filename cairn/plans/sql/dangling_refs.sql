with r as (select * from git_refs where side = 'source' and (starts_with(ref, 'refs/heads/') or starts_with(ref, 'refs/tags/'))
           qualify row_number() over (partition by repo_id, ref order by seq) = 1)
select repo_id, ref, coalesce(peeled_object_id, object_id) as commit_id from r
where not exists (select 1 from git_commits c where c.repo_id = r.repo_id
                  and c.commit_id = coalesce(r.peeled_object_id, r.object_id))
