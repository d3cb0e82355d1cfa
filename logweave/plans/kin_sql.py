"""Plain-SQL statements of the kinship jobs in DuckDB SQL, over ``kin_lines`` as a view.

Each constant states what one job in :mod:`logweave.plans.kin` returns; the tests compare.
"""

# Lines split at every single space by position; '\N' is NULL; nothing trimmed.
_EDGES = r"""
edges AS (
  SELECT CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS child,
         CASE WHEN f[2] = '\N' THEN NULL ELSE f[2] END AS parent
  FROM (SELECT string_split(line, ' ') AS f FROM kin_lines)
)"""

KIN_EDGES_SQL = f"""WITH {_EDGES}
SELECT child, parent FROM edges"""

TWO_HOP_PATHS_SQL = f"""WITH {_EDGES}
SELECT a.child AS grandchild, b.parent AS grandparent
FROM edges a JOIN edges b ON a.parent = b.child"""

TWO_HOP_PATH_COUNTS_SQL = f"""WITH {_EDGES}
SELECT a.child AS grandchild, b.parent AS grandparent, count(*) AS paths
FROM edges a JOIN edges b ON a.parent = b.child
GROUP BY ALL"""

_KEYED = r"""
keyed AS (
  SELECT child || ':' || parent AS row_key,
         min({'c': child, 'p': parent}) AS m
  FROM edges WHERE child IS NOT NULL AND parent IS NOT NULL
  GROUP BY 1
), kedges AS (
  SELECT row_key, m.c AS child, m.p AS parent FROM keyed
)"""

KIN_KEYED_EDGES_SQL = f"""WITH {_EDGES}, {_KEYED}
SELECT row_key, child, parent FROM kedges"""

_PAIRS = r"""
pairs AS (
  SELECT a.child || ':' || b.parent AS row_key,
         min({'g': a.child, 'p': b.parent}) AS m
  FROM kedges a JOIN kedges b ON a.parent = b.child
  GROUP BY 1
)"""

KIN_KEYED_PAIRS_SQL = f"""WITH {_EDGES}, {_KEYED}, {_PAIRS}
SELECT row_key, m.g AS grandchild, m.p AS grandparent FROM pairs"""

GRANDCHILDREN_PER_ANCESTOR_SQL = f"""WITH {_EDGES}, {_KEYED}, {_PAIRS}
SELECT m.p AS grandparent, count(DISTINCT m.g) AS grandchildren FROM pairs GROUP BY 1"""

CHILDREN_PER_PARENT_SQL = f"""WITH {_EDGES}
SELECT parent, count(DISTINCT child) AS children, count(*) AS lines
FROM edges WHERE child IS NOT NULL AND parent IS NOT NULL GROUP BY parent"""

KIN_KEY_COLLISIONS_SQL = f"""WITH {_EDGES}
SELECT child || ':' || parent AS row_key, count(*) AS pairs
FROM (SELECT DISTINCT child, parent FROM edges WHERE child IS NOT NULL AND parent IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""

KEYED_EDGES_SCAN_SQL = f"""WITH {_EDGES}, {_KEYED}
SELECT row_key, child AS childname, parent AS parentname FROM kedges"""

KIN_FAMILIES_SQL = f"""WITH RECURSIVE {_EDGES},
  links AS (SELECT child AS a, parent AS b FROM edges WHERE child <> '' AND parent <> '' UNION SELECT parent, child FROM edges WHERE child <> '' AND parent <> ''),
  people AS (SELECT child AS person FROM edges WHERE child <> '' UNION SELECT parent FROM edges WHERE parent <> ''),
  reached AS (SELECT person, person AS other FROM people UNION SELECT r.person, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT person, min(other) AS family, count(*) AS members FROM reached GROUP BY person"""
