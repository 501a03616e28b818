select path, url_encode(path) as "full", replace(url_encode(path), '%2F', '/') as keep_slash
from (select distinct path from git_items)
