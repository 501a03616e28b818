with f as (select * from git_items where git_object_type = 'blob'
           qualify row_number() over (partition by repo_id, branch, path order by seq) = 1),
s as (select repo_id, branch, coalesce(size, 0) as size, string_split(path, '/') as segs from f),
anc as (select repo_id, branch, size, '/' as folder from s
        union all
        select repo_id, branch, size, array_to_string(segs[1:i], '/') as folder
        from (select *, unnest(range(2, len(segs))) as i from s))
select repo_id, branch, folder, count(*) as files, cast(sum(size) as bigint) as bytes from anc group by all
