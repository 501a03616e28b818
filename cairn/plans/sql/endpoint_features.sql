select distinct server_url, project,
       regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)', 1) as host,
       regexp_extract(u, '[^/]*$') as collection,
       case when contains(u, 'cloud.devhub.example') then 'organization' else 'collection' end as kind,
       regexp_replace(u, '^[A-Za-z][A-Za-z0-9+.-]*://', '') || '/' || project || '/_git/' as remote
from (select server_url, project, regexp_replace(server_url, '/+$', '') as u from projects)
