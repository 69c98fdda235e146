"""Declarative definitions of the jobs' results, in DuckDB SQL.

Each constant states, over the raw tables registered under their own names
(chart_rows, chart_specs, color_sets, colors), what one job returns. They are
written independently of the Spark plans (row-level windows instead of the
aggregate-and-join-back form, ``string_agg`` instead of fragment arrays) so
that comparing the two checks the plans. They are used by the test suite.
Timestamps are returned as plain UTC timestamps, as Spark returns them in a
UTC session.
"""

# --- shared building blocks ----------------------------------------------------------------

_LANDED = """
    select chart_id, id, nullif(value, '') as value, nullif(url, '') as url, batch_id, loaded_at
    from chart_rows
"""

_CLEAN = f"""
    landed as ({_LANDED}),
    latest as (
        select *, max(loaded_at) over (partition by chart_id, id) as latest_at
        from landed where id is not null
    ),
    at_latest as (select * from latest where loaded_at = latest_at),
    n_versions as (
        select chart_id, id, count(*) as n
        from (select distinct chart_id, id, value, url from at_latest)
        group by chart_id, id
    ),
    clean as (
        select a.chart_id, a.id, any_value(a.value) as value, any_value(a.url) as url,
               max(a.batch_id) as batch_id, max(a.loaded_at) as loaded_at
        from at_latest a join n_versions v on a.chart_id = v.chart_id and a.id = v.id
        where v.n = 1
        group by a.chart_id, a.id
    )
"""

_SPECS = """
    spec_text as (
        select chart_id,
               nullif(palette_source, '') as palette_source, nullif(color_list, '') as color_list,
               nullif(others_color, '') as others_color, nullif(set_name, '') as set_name,
               nullif(rank_mode, '') as rank_mode, nullif(square_size, '') as square_size,
               nullif(per_col, '') as per_col, nullif(others_label, '') as others_label,
               nullif(empty_message, '') as empty_message
        from chart_specs
    ),
    typed as (
        select chart_id,
               case when palette_source = '1' then 'list' else 'table' end as source,
               case when rank_mode = '1' then 'first' else 'frequent' end as mode,
               case when square_size is null then 20
                    when regexp_full_match(trim(square_size), '[0-9]+')
                         and try_cast(trim(square_size) as bigint) >= 1
                    then try_cast(trim(square_size) as bigint) end as size,
               case when per_col is null then 20
                    when regexp_full_match(trim(per_col), '[0-9]+')
                         and try_cast(trim(per_col) as bigint) >= 1
                    then try_cast(trim(per_col) as bigint) end as per_col,
               coalesce(others_label, 'Other values') as others_label,
               empty_message, color_list, others_color, set_name,
               coalesce(len(list_filter(regexp_extract_all(color_list, '[^,]+'), lambda t: length(t) > 7)), 0) > 0
                   as long_token
        from spec_text
    ),
    valid as (
        select chart_id, source, mode, size, per_col, others_label, empty_message,
               color_list, others_color, set_name
        from typed
        where size is not null and per_col is not null and not (source = 'list' and long_token)
    )
"""

_CATALOG = """
    set_names as (select color_set_name, count(*) as n_sets from color_sets group by color_set_name),
    usable as (
        select s.* from color_sets s join set_names n on s.color_set_name = n.color_set_name
        where n.n_sets = 1
    ),
    distinct_colors as (select distinct color_id, hex_value, color_set_id from colors),
    catalog as (
        select u.color_set_id, u.color_set_name, u.others_color,
               coalesce(list(c.hex_value order by c.color_id) filter (where c.color_id is not null),
                        []::varchar[]) as colors
        from usable u left join distinct_colors c on c.color_set_id = u.color_set_id
        group by u.color_set_id, u.color_set_name, u.others_color
    )
"""

_PALETTES = f"""
    {_SPECS},
    {_CATALOG},
    list_specs as (
        select chart_id, regexp_extract_all(coalesce(color_list, ''), '[^,]+') as toks, others_color
        from valid where source = 'list'
    ),
    table_specs as (
        select v.chart_id, c.colors as toks, c.others_color
        from valid v join catalog c on v.set_name = c.color_set_name
        where v.source = 'table'
    ),
    palette_lists as (select * from list_specs union all select * from table_specs),
    palettes as (
        select chart_id, unnest(range(1, len(toks) + 1)) as slot, unnest(toks) as color, others_color
        from palette_lists where len(toks) > 0
        union all
        select chart_id, null::bigint, null::varchar, others_color from palette_lists where len(toks) = 0
    )
"""

def _colored(mode: str = "mode", rows: str = "clean") -> str:
    """The colored-rows CTE chain; ``mode`` is an SQL expression for each chart's ranking mode."""
    return f"""
    {_CLEAN},
    {_PALETTES},
    palette_k as (
        select chart_id, count(slot) as n_slots, max(others_color) as others_color
        from palettes group by chart_id
    ),
    drawn as (
        select v.chart_id, v.mode, v.size, v.per_col, v.others_label, v.empty_message,
               k.n_slots, k.others_color
        from valid v join palette_k k on v.chart_id = k.chart_id
    ),
    counted as (
        select c.chart_id, c.id, c.value, c.url, d.mode, d.others_label, d.others_color, d.size, d.per_col,
               min(c.id) over (partition by c.chart_id, c.value) as first_id,
               count(*) over (partition by c.chart_id, c.value) as n_rows
        from {rows} c join drawn d on c.chart_id = d.chart_id
    ),
    ranked as (
        select *,
               case when {mode} = 'first'
                    then dense_rank() over (partition by chart_id order by first_id)
                    else dense_rank() over (partition by chart_id order by n_rows desc, value asc nulls last)
               end as rank
        from counted
    ),
    colored as (
        select r.chart_id, r.id, r.value, r.url, r.rank::bigint as rank, p.slot, p.color,
               p.color is null as is_other,
               case when p.color is null then r.others_label else r.value end as label,
               case when p.color is null then r.others_color else p.color end as fill,
               r.size, r.per_col, r.others_label, r.others_color
        from ranked r left join palettes p on p.chart_id = r.chart_id and p.slot = r.rank
    )
"""


_COLORED = _colored()

CLEAN_ROWS_SQL = f"""
with {_CLEAN}
select chart_id, id, value, url, batch_id, loaded_at::timestamp as loaded_at from clean
"""

VALID_SPECS_SQL = f"with {_SPECS} select * from valid"

CLEAN_CATALOG_SQL = f"""
with {_CATALOG}
select color_set_id, color_set_name, others_color, colors, len(colors)::bigint as n_colors from catalog
"""

RESOLVED_PALETTES_SQL = f"with {_PALETTES} select chart_id, slot, color, others_color from palettes"

COLORED_ROWS_SQL = f"""
with {_COLORED}
select chart_id, id, value, rank, slot, color, is_other, label, fill from colored
"""

SOURCE_QUERY_SQL = """
select id::bigint as id, nullif(value, '') as value, nullif(url, '') as url
from chart_rows where chart_id = 8999999999990099
"""

PROJECTED_ROWS_SQL = """
select chart_id, id, nullif(value, '') as value, nullif(url, '') as url from chart_rows
"""

LIST_PALETTES_SQL = """
with toks as (
    select chart_id, regexp_extract_all(coalesce(color_list, ''), '[^,]+') as toks
    from chart_specs where palette_source = '1'
)
select chart_id, unnest(range(1, len(toks) + 1)) as slot, unnest(toks) as color
from toks
where len(toks) > 0 and len(list_filter(toks, lambda t: length(t) > 7)) = 0
"""

TABLE_PALETTES_SQL = f"""
with {_CATALOG},
listed as (
    select s.chart_id, c.colors
    from chart_specs s join catalog c on s.set_name = c.color_set_name
    where s.palette_source is distinct from '1'
)
select chart_id, unnest(range(1, len(colors) + 1)) as slot, unnest(colors) as color
from listed where len(colors) > 0
"""

PALETTE_FALLBACK_SQL = """
with names as (select color_set_name, count(*) as n, max(others_color) as oc from color_sets group by 1)
select s.chart_id,
       case when s.palette_source = '1' then nullif(s.others_color, '')
            when n.n = 1 then n.oc end as others_color,
       case when s.palette_source = '1' then null
            when coalesce(n.n, 0) = 0 then 'unknown_set'
            when n.n > 1 then 'ambiguous_set' end as problem
from chart_specs s left join names n on s.set_name = n.color_set_name
"""

BUCKETED_ROWS_SQL = f"""
with {_COLORED}
select chart_id, id, value, is_other, label, fill from colored
"""

FIRST_SEEN_ASSIGNMENT_SQL = f"""
with {_colored("'first'")}
select chart_id, id, value, slot, color from colored
"""

FREQUENT_ASSIGNMENT_SQL = f"""
with {_colored("'frequent'")}
select chart_id, id, value, slot, color from colored
"""

_GRID = f"""
    {_CLEAN},
    {_SPECS},
    cells as (
        select c.chart_id, c.id, v.size, v.per_col,
               ((c.id - 1) - ((c.id - 1) % v.per_col + v.per_col) % v.per_col) // v.per_col as grid_col,
               (c.id - 1) % v.per_col as grid_row
        from clean c join valid v on c.chart_id = v.chart_id
    ),
    placed as (
        select *, grid_col * (size + 2) + 2 as x, grid_row * (size + 2) + 24 as y from cells
    )
"""

GRID_LAYOUT_SQL = f"""
with {_GRID}
select chart_id, id, grid_col::bigint as grid_col, grid_row::bigint as grid_row, x::bigint as x, y::bigint as y
from placed
"""

AXIS_TICKS_SQL = f"""
with {_GRID}
select chart_id, id, x::bigint as x, 20::bigint as y,
       ((id - (id % per_col + per_col) % per_col) // per_col)::bigint as tick,
       '<text x="' || x::bigint || '" y="20" fill="#808080">'
           || ((id - (id % per_col + per_col) % per_col) // per_col)::bigint || '</text>' as markup
from placed where id % (5 * per_col) = 0
"""

CANVAS_SIZE_SQL = f"""
with {_CLEAN},
{_SPECS}
select c.chart_id, count(*)::bigint as n_rows,
       (ceil(count(*) / v.per_col) * (v.size + 2) + 2)::bigint as width,
       ((v.per_col + 2) * v.size + 24)::bigint as height
from clean c join valid v on c.chart_id = v.chart_id
group by c.chart_id, v.size, v.per_col
"""

EMPTY_CHARTS_SQL = f"""
with {_CLEAN},
{_SPECS}
select chart_id, empty_message as html from valid
where chart_id not in (select chart_id from clean)
"""

FIRST_IDS_SQL = f"""
with {_CLEAN}
select chart_id, id, value, min(id) over (partition by chart_id, value) as first_id from clean
"""

VALUE_COUNTS_SQL = f"""
with {_CLEAN}
select chart_id, id, value, count(*) over (partition by chart_id, value) as value_count from clean
"""

FIRST_SEEN_RANKS_SQL = f"""
with {_CLEAN},
firsts as (select chart_id, value, min(id) as first_id from clean group by chart_id, value)
select chart_id, value, first_id,
       dense_rank() over (partition by chart_id order by first_id)::bigint as rank
from firsts
"""

FREQUENT_RANKS_SQL = f"""
with {_CLEAN},
counts as (select chart_id, value, count(*) as value_count from clean group by chart_id, value)
select chart_id, value, value_count,
       dense_rank() over (partition by chart_id order by value_count desc, value asc nulls last)::bigint as rank
from counts
"""

TOP_VALUES_SQL = f"""
with {_COLORED}
select distinct chart_id, value, slot from colored where slot is not null
"""

_LEGEND = f"""
    {_COLORED},
    legend as (
        select distinct chart_id, slot, value as label, color, false as is_other
        from colored where color is not null
        union all
        select chart_id, null::bigint, others_label, others_color, true
        from drawn where chart_id in (select chart_id from clean)
    )
"""

LEGEND_ENTRIES_SQL = f"with {_LEGEND} select * from legend"

ROW_ID_REPORT_SQL = """
with per_chart as (
    select chart_id, count(*) as n_rows, count(*) - count(id) as n_null,
           count(id) - count(distinct id) as n_duplicate,
           count(*) filter (where id < 1) as n_below_one, max(id) as max_id
    from chart_rows group by chart_id
),
present as (
    select chart_id, count(distinct id) as n_present from chart_rows where id >= 1 group by chart_id
)
select p.chart_id, p.n_rows::bigint as n_rows, p.n_null::bigint as n_null,
       p.n_duplicate::bigint as n_duplicate, p.n_below_one::bigint as n_below_one,
       (case when p.max_id is null or p.max_id < 1 then 0
             else p.max_id - coalesce(q.n_present, 0) end)::bigint as n_missing
from per_chart p left join present q on p.chart_id = q.chart_id
"""

CATALOG_VIOLATIONS_SQL = """
select 'null_set_id' as rule, (select count(*) from color_sets where color_set_id is null)::bigint as violations
union all select 'duplicate_set_id',
    (select count(color_set_id) - count(distinct color_set_id) from color_sets)::bigint
union all select 'duplicate_set_name',
    (select count(color_set_name) - count(distinct color_set_name) from color_sets)::bigint
union all select 'null_color_id', (select count(*) from colors where color_id is null)::bigint
union all select 'duplicate_color_id',
    (select count(color_id) - count(distinct color_id) from colors)::bigint
union all select 'orphan_color',
    (select count(*) from colors where color_set_id is not null
        and color_set_id not in (select color_set_id from color_sets where color_set_id is not null))::bigint
union all select 'malformed_color',
    ((select count(*) from colors
        where hex_value is not null and not regexp_full_match(hex_value, '#[0-9A-Fa-f]{6}'))
     + (select count(*) from color_sets
        where others_color is not null and not regexp_full_match(others_color, '#[0-9A-Fa-f]{6}')))::bigint
union all select 'null_color', (select count(*) from colors where hex_value is null)::bigint
"""


def _escape(expr: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),"
        f" '\"', '&quot;'), '''', '&#39;')"
    )


_STYLES = f"""
    style_rules as (
        select distinct chart_id, slot,
               '<style type="text/css"><![CDATA[ .c' || slot || '_' || chart_id || ' {{ fill: '
                   || coalesce({_escape("color")}, '') || '; }} ]]></style>' as markup
        from colored where color is not null
        union all
        select chart_id, null::bigint,
               '<style type="text/css"><![CDATA[ .c0_' || chart_id || ' {{ fill: '
                   || coalesce({_escape("others_color")}, '') || '; }} ]]></style>'
        from drawn where chart_id in (select chart_id from clean)
    )
"""

STYLE_RULES_SQL = f"with {_COLORED}, {_STYLES} select * from style_rules"

_CELLS = f"""
    placed as (
        select *,
               ((id - 1) - ((id - 1) % per_col + per_col) % per_col) // per_col * (size + 2) + 2 as x,
               (id - 1) % per_col * (size + 2) + 24 as y,
               coalesce(lower(url) like 'http://%' or lower(url) like 'https://%'
                        or (url like '/%' and url not like '//%'), false) as linked
        from colored
    ),
    cells as (
        select chart_id, id, x, y,
               '<g><title>' || coalesce({_escape("value")}, '') || '</title>'
               || case when linked then '<a xlink:href="' || {_escape("url")} || '" target="_blank">' else '' end
               || '<rect x="' || x::bigint || '" y="' || y::bigint || '" width="' || size || '" height="' || size
               || '" class="c' || case when is_other then 0 else slot end || '_' || chart_id
               || '" style="cursor:pointer;"/>'
               || case when linked then '</a>' else '' end || '</g>' as markup
        from placed
    )
"""

CELL_MARKUP_SQL = f"with {_COLORED}, {_CELLS} select chart_id, id, markup from cells"

_LEGEND_MARKUP = f"""
    legend_markup as (
        select l.chart_id, l.slot,
               '<div style="display: inline-block; margin: 5px;"><div style="width: ' || d.size
               || 'px; height: ' || d.size || 'px; background-color: ' || coalesce({_escape("l.color")}, '')
               || '; margin: 5px; display: inline-block; vertical-align: middle;"></div>'
               || '<p style="display: inline-block; margin: 5px; vertical-align: middle;">'
               || coalesce({_escape("l.label")}, '') || '</p></div>' as markup
        from legend l join drawn d on l.chart_id = d.chart_id
    )
"""

LEGEND_MARKUP_SQL = f"with {_LEGEND}, {_LEGEND_MARKUP} select * from legend_markup"

_FRAGMENTS = f"""
    {_LEGEND},
    {_STYLES},
    {_CELLS},
    {_LEGEND_MARKUP},
    canvas as (
        select chart_id, count(*) as n_rows, any_value(size) as size, any_value(per_col) as per_col
        from colored group by chart_id
    ),
    last_slot as (
        select d.chart_id, coalesce(max(c.slot), 0) + 1 as fallback_seq
        from canvas d left join colored c on c.chart_id = d.chart_id and c.color is not null
        group by d.chart_id
    ),
    fragments as (
        select chart_id, 1 as section, 1 as seq,
               '<div style="display: inline-block; vertical-align: baseline; width: 100%; overflow-x: auto;">'
               || '<svg width="' || (ceil(n_rows / per_col) * (size + 2) + 2)::bigint
               || '" height="' || ((per_col + 2) * size + 24)::bigint || '"><defs>' as markup
        from canvas
        union all
        select s.chart_id, 2, coalesce(s.slot, l.fallback_seq), s.markup
        from style_rules s join last_slot l on s.chart_id = l.chart_id
        union all select chart_id, 3, 1, '</defs>' from canvas
        union all select chart_id, 4, 2 * id, markup from cells
        union all
        select chart_id, 4, 2 * id + 1,
               '<text x="' || x::bigint || '" y="20" fill="#808080">'
               || ((id - (id % per_col + per_col) % per_col) // per_col)::bigint || '</text>'
        from placed where id % (5 * per_col) = 0
        union all select chart_id, 5, 1, '</svg></div>' from canvas
        union all
        select chart_id, 6, 1, '<div style="display: inline-block; vertical-align: baseline;">' from canvas
        union all
        select m.chart_id, 7, coalesce(m.slot, l.fallback_seq), m.markup
        from legend_markup m join last_slot l on m.chart_id = l.chart_id
        union all select chart_id, 8, 1, '</div>' from canvas
    ),
    documents as (
        select chart_id, string_agg(markup, chr(10) order by section, seq) as html
        from fragments group by chart_id
        union all
        select chart_id, empty_message from valid where chart_id not in (select chart_id from clean)
    )
"""

FRAGMENTS_SQL = f"""
with {_FRAGMENTS}
select chart_id, section::bigint as section, seq::bigint as seq, markup from fragments
"""

DOCUMENTS_SQL = f"with {_FRAGMENTS} select chart_id, html from documents"

ONE_DOCUMENT_SQL = f"with {_FRAGMENTS} select chart_id, html from documents where chart_id = 8999999999990099"

CHANGED_DOCUMENTS_SQL = f"""
with {_FRAGMENTS}
select chart_id, html from documents
where chart_id in (
    select chart_id from chart_rows where loaded_at > timestamptz '2026-06-01 00:00:00+00'
    union select chart_id from chart_specs where updated_at > timestamptz '2026-06-01 00:00:00+00'
)
"""

AS_OF_DOCUMENTS_SQL = DOCUMENTS_SQL.replace(
    "from chart_rows\n", "from chart_rows where loaded_at <= timestamptz '2026-05-01 00:00:00+00'\n", 1
)

# --- reports ---------------------------------------------------------------------------------

CHART_SUMMARY_SQL = f"""
with {_CLEAN},
{_SPECS},
ids as (select chart_id from chart_rows union select chart_id from chart_specs),
landed_stats as (
    select chart_id, count(*) as n_raw, min(loaded_at) as first_at, max(loaded_at) as last_at
    from chart_rows group by chart_id
),
clean_stats as (
    select chart_id, count(*) as n_clean, count(distinct coalesce(value, chr(0) || 'null')) as n_values,
           count(*) filter (where value is null) as n_null
    from clean group by chart_id
)
select i.chart_id,
       i.chart_id in (select chart_id from chart_specs) as has_spec,
       i.chart_id in (select chart_id from valid) as valid_spec,
       coalesce(l.n_raw, 0)::bigint as n_raw_rows, coalesce(c.n_clean, 0)::bigint as n_clean_rows,
       coalesce(c.n_values, 0)::bigint as n_values, coalesce(c.n_null, 0)::bigint as n_null_values,
       l.first_at::timestamp as first_loaded_at, l.last_at::timestamp as last_loaded_at
from ids i left join landed_stats l on i.chart_id = l.chart_id left join clean_stats c on i.chart_id = c.chart_id
"""

_VALUE_TABLE = f"""
    {_COLORED},
    value_table as (
        select chart_id, value, any_value(slot) as slot, any_value(color) as color,
               bool_or(is_other) as is_other, any_value(fill) as fill, count(*) as n_rows
        from colored group by chart_id, value
    )
"""

OVERFLOW_REPORT_SQL = f"""
with {_VALUE_TABLE}
select v.chart_id, sum(v.n_rows)::bigint as n_rows, count(*)::bigint as n_values, any_value(d.n_slots)::bigint as n_slots,
       count(*) filter (where v.color is not null)::bigint as n_colored_values,
       coalesce(sum(v.n_rows) filter (where v.is_other), 0)::bigint as n_other_rows,
       coalesce(sum(v.n_rows) filter (where v.is_other), 0) / sum(v.n_rows) as other_share
from value_table v join drawn d on v.chart_id = d.chart_id
group by v.chart_id
"""

PALETTE_USAGE_SQL = f"""
with {_VALUE_TABLE},
per_chart as (
    select chart_id, sum(n_rows) as n_rows, sum(n_rows) filter (where not is_other) as n_colored
    from value_table group by chart_id
),
users as (
    select c.color_set_id, v.chart_id from valid v join catalog c on v.set_name = c.color_set_name
    where v.source = 'table'
)
select c.color_set_id, c.color_set_name, count(u.chart_id)::bigint as n_charts,
       coalesce(sum(p.n_rows), 0)::bigint as n_rows, coalesce(sum(p.n_colored), 0)::bigint as n_colored_rows
from catalog c left join users u on c.color_set_id = u.color_set_id left join per_chart p on u.chart_id = p.chart_id
group by c.color_set_id, c.color_set_name
"""

MODE_COMPARISON_SQL = f"""
with {_colored("'first'")},
first_slots as (select distinct chart_id, value, slot from colored where slot is not null),
freq as (
    select chart_id, value, dense_rank() over (partition by chart_id order by n desc, value asc nulls last) as rank
    from (select c.chart_id, c.value, count(*) as n from clean c join drawn d on c.chart_id = d.chart_id
          group by c.chart_id, c.value)
),
freq_slots as (
    select f.chart_id, f.value, p.slot from freq f join palettes p on p.chart_id = f.chart_id and p.slot = f.rank
)
select coalesce(a.chart_id, b.chart_id) as chart_id, case when a.chart_id is not null then a.value else b.value end as value,
       a.slot as slot_first, b.slot as slot_frequent
from first_slots a full join freq_slots b on a.chart_id = b.chart_id and a.value is not distinct from b.value
where a.slot is distinct from b.slot
"""

COVERAGE_SQL = f"""
with {_CLEAN},
counts as (select chart_id, value, count(*) as n from clean group by chart_id, value),
ranked as (
    select *, row_number() over (partition by chart_id order by n desc, value asc nulls last) as rank,
           sum(n) over (partition by chart_id order by n desc, value asc nulls last
                        rows between unbounded preceding and current row) as covered,
           sum(n) over (partition by chart_id) as total, count(*) over (partition by chart_id) as n_values
    from counts
)
select chart_id, any_value(total)::bigint as n_rows, any_value(n_values)::bigint as n_values,
       min(rank)::bigint as k_needed, arg_min(covered, rank) / any_value(total) as covered_share
from ranked where covered >= 0.9 * total
group by chart_id
"""

GLOBAL_COLORS_SQL = f"""
with {_CLEAN},
{_CATALOG},
largest as (select colors from catalog order by len(colors) desc, color_set_id asc limit 1),
slots as (select unnest(range(1, len(colors) + 1)) as slot, unnest(colors) as color from largest),
per_value as (select value, count(*) as n_rows, count(distinct chart_id) as n_charts from clean group by value),
ranked as (select *, dense_rank() over (order by n_rows desc, value asc nulls last) as rank from per_value)
select r.value, r.n_rows::bigint as n_rows, r.n_charts::bigint as n_charts, r.rank::bigint as rank, s.color
from ranked r left join slots s on s.slot = r.rank
"""

COLOR_CONFLICTS_SQL = f"""
with {_VALUE_TABLE}
select value, count(*)::bigint as n_charts, count(distinct fill)::bigint as n_fills
from value_table where value is not null group by value having count(distinct fill) >= 2
"""

UNSAFE_URLS_SQL = f"""
with {_CLEAN},
kinds as (
    select chart_id, url,
           case when url is null then null
                when lower(url) like 'http://%' or lower(url) like 'https://%' then 'absolute'
                when url like '/%' and url not like '//%' then 'relative' else 'unsafe' end as kind
    from clean
)
select chart_id, count(url)::bigint as n_url, count(*) filter (where kind = 'absolute')::bigint as n_absolute,
       count(*) filter (where kind = 'relative')::bigint as n_relative,
       count(*) filter (where kind = 'unsafe')::bigint as n_unsafe
from kinds group by chart_id
"""

MARKUP_HAZARDS_SQL = f"""
with {_CLEAN},
{_SPECS},
charts as (select chart_id from clean union select chart_id from valid),
hazards as (
    select chart_id, count(*) as n_rows, count(distinct value) as n_values from clean
    where regexp_matches(value, '[&<>"'']') group by chart_id
)
select c.chart_id, coalesce(h.n_rows, 0)::bigint as n_rows, coalesce(h.n_values, 0)::bigint as n_values,
       regexp_matches(v.others_label, '[&<>"'']') as label_hazard,
       case when v.chart_id is null then null
            else coalesce(regexp_matches(v.empty_message, '[&<>"'']'), false) end as message_hazard
from charts c left join hazards h on c.chart_id = h.chart_id left join valid v on c.chart_id = v.chart_id
"""

_CANVAS_CELLS = f"""
    {_CLEAN},
    {_SPECS},
    canvas as (
        select c.chart_id, count(*) as n_rows, any_value(v.size) as size, any_value(v.per_col) as per_col,
               ceil(count(*) / any_value(v.per_col)) * (any_value(v.size) + 2) + 2 as width,
               (any_value(v.per_col) + 2) * any_value(v.size) + 24 as height
        from clean c join valid v on c.chart_id = v.chart_id group by c.chart_id
    ),
    placed as (
        select c.chart_id, c.id, k.size, k.per_col, k.width, k.height,
               ((c.id - 1) - ((c.id - 1) % k.per_col + k.per_col) % k.per_col) // k.per_col * (k.size + 2) + 2 as x,
               (c.id - 1) % k.per_col * (k.size + 2) + 24 as y
        from clean c join canvas k on c.chart_id = k.chart_id
    ),
    off as (
        select *, x < 0 or y < 0 or x + size > width or y + size > height as off_canvas from placed
    )
"""

CLIPPED_CHARTS_SQL = f"""
with {_CANVAS_CELLS}
select chart_id, any_value(size)::bigint as size, any_value(per_col)::bigint as per_col,
       any_value(height)::bigint as height,
       ((any_value(per_col) - 1) * (any_value(size) + 2) + 24 + any_value(size))::bigint as bottom,
       (any_value(per_col) - 1) * (any_value(size) + 2) + 24 + any_value(size) > any_value(height) as clipped,
       count(*) filter (where off_canvas)::bigint as n_off_canvas
from off group by chart_id
"""

OFF_CANVAS_CELLS_SQL = f"""
with {_CANVAS_CELLS}
select chart_id, id, x::bigint as x, y::bigint as y, width::bigint as width, height::bigint as height
from off where off_canvas
"""

ID_GAPS_SQL = f"""
with {_CLEAN},
points as (select chart_id, id from clean where id >= 1 union all select distinct chart_id, 0 from clean where id >= 1),
nexts as (select chart_id, id, lead(id) over (partition by chart_id order by id) as nxt from points)
select chart_id, id + 1 as gap_start, nxt - 1 as gap_end, nxt - id - 1 as gap_len
from nexts where nxt > id + 1
"""

DENSE_IDS_SQL = f"""
with {_CLEAN}
select chart_id, id as old_id, row_number() over (partition by chart_id order by id)::bigint as new_id from clean
"""

ORPHAN_ROWS_SQL = """
select chart_id, count(*)::bigint as n_rows, min(loaded_at)::timestamp as first_loaded_at,
       max(loaded_at)::timestamp as last_loaded_at
from chart_rows where chart_id not in (select chart_id from chart_specs) group by chart_id
"""

DUPLICATE_IDS_SQL = """
select chart_id, id, count(*)::bigint as n_rows,
       count(distinct (coalesce(nullif(value, ''), chr(0)), coalesce(nullif(url, ''), chr(0))))::bigint as n_versions,
       min(loaded_at)::timestamp as first_loaded_at, max(loaded_at)::timestamp as last_loaded_at
from chart_rows where id is not null group by chart_id, id having count(*) >= 2
"""

LATE_ROWS_SQL = """
with r as (select chart_id, id, loaded_at from chart_rows where id is not null),
per_id as (select chart_id, id, min(loaded_at) as min_at from r group by chart_id, id),
thresholds as (
    select chart_id, id,
           min(min_at) over (partition by chart_id order by id desc rows between unbounded preceding and 1 preceding)
               as later_min
    from per_id
)
select r.chart_id, count(*)::bigint as n_rows,
       count(*) filter (where r.loaded_at > t.later_min)::bigint as n_late, max(r.loaded_at)::timestamp as last_loaded_at
from r join thresholds t on r.chart_id = t.chart_id and r.id = t.id group by r.chart_id
"""

BATCH_REPORT_SQL = """
with firsts as (select chart_id, id, min(loaded_at) as first_at from chart_rows where id is not null group by 1, 2)
select r.batch_id, count(*)::bigint as n_rows, count(distinct r.chart_id)::bigint as n_charts,
       count(*) filter (where r.id is null)::bigint as n_null_id,
       count(*) filter (where r.loaded_at > f.first_at)::bigint as n_repeat_keys,
       min(r.loaded_at)::timestamp as min_loaded_at, max(r.loaded_at)::timestamp as max_loaded_at
from chart_rows r left join firsts f on r.chart_id = f.chart_id and r.id = f.id
group by r.batch_id
"""

LONG_VALUES_SQL = f"""
with {_CLEAN}
select chart_id, id, 'value' as field, length(value)::bigint as n_chars from clean where length(value) > 4000
union all
select chart_id, id, 'url', length(url)::bigint from clean where length(url) > 4000
"""

INVALID_SPECS_SQL = f"""
with {_CLEAN},
{_SPECS},
names as (select color_set_name, count(*) as n from color_sets group by 1)
select chart_id, 'bad_size' as reason from typed where size is null
union all select chart_id, 'bad_per_col' from typed where per_col is null
union all select chart_id, 'long_color_token' from typed where source = 'list' and long_token
union all
select t.chart_id, case when coalesce(n.n, 0) = 0 then 'unknown_set' else 'ambiguous_set' end
from typed t left join names n on t.set_name = n.color_set_name
where t.source = 'table' and coalesce(n.n, 0) <> 1 and t.chart_id in (select chart_id from clean)
"""

SIZE_HISTOGRAM_SQL = f"""
with {_CLEAN},
sizes as (select chart_id, count(*) as n from clean group by chart_id),
guessed as (select n, floor(log2(n))::bigint as g from sizes),
bucketed as (
    select n, case when (1::bigint << (g + 1)) <= n then g + 1 when (1::bigint << g) > n then g - 1 else g end as bucket
    from guessed
)
select bucket::bigint as bucket, (1::bigint << bucket)::bigint as lower, count(*)::bigint as n_charts,
       sum(n)::bigint as n_rows, max(n)::bigint as max_rows
from bucketed group by bucket
"""

BAD_PALETTE_COLORS_SQL = f"""
with {_PALETTES}
select chart_id, slot, color from palettes
where slot is not null and (color is null or not regexp_full_match(color, '#[0-9A-Fa-f]{{6}}'))
union all
select chart_id, null::bigint, max(others_color) from palettes group by chart_id
having max(others_color) is null or not regexp_full_match(max(others_color), '#[0-9A-Fa-f]{{6}}')
"""

LEGEND_CHURN_SQL = (
    "with before_rows as (\n"
    + TOP_VALUES_SQL.replace("from chart_rows\n", "from chart_rows where loaded_at <= timestamptz '2026-05-01 00:00:00+00'\n", 1)
    + "), after_rows as (\n"
    + TOP_VALUES_SQL.replace("from chart_rows\n", "from chart_rows where loaded_at <= timestamptz '2026-06-01 00:00:00+00'\n", 1)
    + """)
select coalesce(b.chart_id, a.chart_id) as chart_id, case when b.chart_id is not null then b.value else a.value end as value,
       b.slot as slot_before, a.slot as slot_after
from before_rows b full join after_rows a on b.chart_id = a.chart_id and b.value is not distinct from a.value
where b.slot is distinct from a.slot
"""
)

ROW_HISTORY_SQL = f"""
with landed as ({_LANDED}),
moments as (
    select chart_id, id, loaded_at, count(distinct {{'v': value, 'u': url}}) > 1 as clash, max(value) as value, max(url) as url
    from landed where id is not null group by chart_id, id, loaded_at
),
marked as (
    select *, coalesce(
        clash = lag(clash) over p and (clash or (value is not distinct from lag(value) over p and url is not distinct from lag(url) over p)), false
    ) as same
    from moments window p as (partition by chart_id, id order by loaded_at)
),
islands as (select *, count(*) filter (where not same) over (partition by chart_id, id order by loaded_at) as island from marked),
spans as (
    select chart_id, id, island, bool_or(clash) as clash, max(value) as value, max(url) as url, min(loaded_at) as valid_from
    from islands group by chart_id, id, island
),
ended as (select *, lead(valid_from) over (partition by chart_id, id order by island) as valid_to from spans)
select chart_id, id, value, url, valid_from::timestamp as valid_from, valid_to::timestamp as valid_to from ended where not clash
"""

STABLE_LEGEND_SQL = (
    "with before_rows as (\n"
    + TOP_VALUES_SQL.replace("from chart_rows\n", "from chart_rows where loaded_at <= timestamptz '2026-05-01 00:00:00+00'\n", 1)
    + "), after_rows as (\n"
    + TOP_VALUES_SQL.replace("from chart_rows\n", "from chart_rows where loaded_at <= timestamptz '2026-06-01 00:00:00+00'\n", 1)
    + "), slots as (\n" + RESOLVED_PALETTES_SQL + """),
known as (
    select a.chart_id, a.value, a.slot as rank, b.slot
    from after_rows a left join before_rows b on a.chart_id = b.chart_id and a.value is not distinct from b.value
),
free as (
    select chart_id, slot, row_number() over (partition by chart_id order by slot) as turn
    from slots where slot is not null and (chart_id, slot) not in (select (chart_id, slot) from known where slot is not null)
),
new as (select chart_id, value, row_number() over (partition by chart_id order by rank) as turn from known where slot is null),
legend as (
    select chart_id, value, slot, true as kept from known where slot is not null
    union all
    select n.chart_id, n.value, f.slot, false from new n join free f on n.chart_id = f.chart_id and n.turn = f.turn
)
select l.chart_id, l.value, l.slot, s.color, l.kept from legend l join slots s on l.chart_id = s.chart_id and l.slot = s.slot
"""
)

PALETTE_CONTRAST_SQL = f"""
with {_LEGEND},
named as (select chart_id, slot, color from legend where regexp_full_match(color, '#[0-9A-Fa-f]{{6}}')),
channels as (
    select *, list_transform([2, 4, 6], lambda k: ('0x' || substring(color, k, 2))::int / 255) as c from named
),
linear as (select *, list_transform(c, lambda x: case when x <= 0.04045 then x / 12.92 else ((x + 0.055) / 1.055) ** 2.4 end) as l from channels),
tristimulus as (
    select *, [(0.4124 * l[1] + 0.3576 * l[2] + 0.1805 * l[3]) / 0.9505, 0.2126 * l[1] + 0.7152 * l[2] + 0.0722 * l[3],
               (0.0193 * l[1] + 0.1192 * l[2] + 0.9505 * l[3]) / 1.089] as t
    from linear
),
roots as (select *, list_transform(t, lambda x: case when x > 0.008856 then cbrt(x) else 7.787 * x + 16 / 116 end) as f from tristimulus),
points as (select *, [116 * f[2] - 16, 500 * (f[1] - f[2]), 200 * (f[2] - f[3])] as p from roots)
select a.chart_id, a.slot as slot_a, b.slot as slot_b, a.color as color_a, b.color as color_b, list_distance(a.p, b.p) as distance
from points a join points b on a.chart_id = b.chart_id and a.slot is not null and (b.slot is null or a.slot < b.slot)
where list_distance(a.p, b.p) < 10
"""

DOCUMENT_PARTS_SQL = f"""
with {_FRAGMENTS},
part_cells as (select *, floor((floor(seq / 2) - 1) / 1000) as span from fragments where section = 4),
part_spans as (select *, row_number() over (partition by chart_id order by span) as part from (select distinct chart_id, span from part_cells)),
last_part as (select chart_id, max(part) as n from part_spans group by chart_id),
part_fragments as (
    select g.chart_id, s.part, g.section, g.seq, g.markup from part_cells g join part_spans s on g.chart_id = s.chart_id and g.span = s.span
    union all
    select f.chart_id, case when f.section < 4 then 1 else n end, f.section, f.seq, f.markup
    from fragments f join last_part l on f.chart_id = l.chart_id where f.section <> 4
),
part_texts as (
    select chart_id, part, string_agg(markup, chr(10) order by section, seq) as text,
           count(*) filter (where section = 4 and seq % 2 = 0) as n_cells,
           min(seq // 2) filter (where section = 4 and seq % 2 = 0) as first_id, max(seq // 2) filter (where section = 4 and seq % 2 = 0) as last_id
    from part_fragments group by chart_id, part
)
select chart_id, part::bigint as part, n_cells, first_id::bigint as first_id, last_id::bigint as last_id, strlen(text) as n_bytes, md5(text) as md5
from part_texts
"""

ORDER_CHARTS_SQL = """
with numbered as (
    select o_orderpriority as chart, o_orderkey, n_name as value,
           row_number() over (partition by o_orderpriority order by o_orderdate asc nulls last, o_orderkey) as id
    from orders left join customer on o_custkey = c_custkey left join nation on c_nationkey = n_nationkey
),
seen as (select *, min(id) over (partition by chart, value) as first_id from numbered),
ranked as (select *, dense_rank() over (partition by chart order by first_id) as rank from seen),
palette as (
    select string_split('#808080 #dedede #00de00 #0000de #dede00 #de00de #00dede #a00000 #00a000 #0000a0 '
        || '#808000 #800080 #008080 #600000 #006000 #000060 #606000 #600060 #006060', ' ') as colors
)
select chart, id, o_orderkey, value, case when rank <= 19 then rank end as slot, coalesce(colors[rank], '#000000') as fill,
       (id - 1) // 15 * 22 + 2 as x, (id - 1) % 15 * 22 + 24 as y
from ranked, palette
"""

def _landed_by(sql: str, day: str) -> str:
    """The same definition over the rows landed by the start of that day."""
    return sql.replace("from chart_rows\n", f"from chart_rows where loaded_at <= timestamptz '{day} 00:00:00+00'\n", 1)


DOCUMENT_PATCHES_SQL = f"""
with before_fragments as ({_landed_by(FRAGMENTS_SQL, '2026-05-01')}),
after_fragments as ({_landed_by(FRAGMENTS_SQL, '2026-06-01')})
select coalesce(a.chart_id, b.chart_id) as chart_id, coalesce(a.section, b.section) as section, coalesce(a.seq, b.seq) as seq,
       case when a.chart_id is null then 'removed' when b.chart_id is null then 'added' else 'changed' end as change, a.markup
from before_fragments b full join after_fragments a on a.chart_id = b.chart_id and a.section = b.section and a.seq = b.seq
where a.chart_id is null or b.chart_id is null or a.markup is distinct from b.markup
"""

WITHDRAWN_BATCH_SQL = f"""
with faulty as (select batch_id from chart_rows group by batch_id order by count(*) desc, batch_id limit 1),
all_rows as ({CLEAN_ROWS_SQL}),
other_rows as ({CLEAN_ROWS_SQL.replace("from chart_rows" + chr(10), "from chart_rows where batch_id <> (select batch_id from faulty)" + chr(10), 1)})
select coalesce(a.chart_id, o.chart_id) as chart_id, coalesce(a.id, o.id) as id,
       case when o.chart_id is null then 'removed' when a.chart_id is null then 'added' else 'changed' end as change, o.value, o.url
from all_rows a full join other_rows o on a.chart_id = o.chart_id and a.id = o.id
where a.chart_id is null or o.chart_id is null or a.value is distinct from o.value or a.url is distinct from o.url
"""

ZOOM_TILES_SQL = f"""
with painted as ({COLORED_ROWS_SQL}), places as ({GRID_LAYOUT_SQL}),
zoomed as (
    select p.chart_id, level, p.grid_col >> level as tile_col, p.grid_row >> level as tile_row,
           case when not c.is_other then c.slot end as slot, c.fill
    from painted c join places p on c.chart_id = p.chart_id and c.id = p.id, range(1, 40) r(level)
),
entries as (
    select chart_id, level, tile_col, tile_row, slot, fill, count(*) as n
    from zoomed group by all
),
placed as (
    select *, row_number() over (t order by n desc, slot nulls last) as place, sum(n) over t as n_cells
    from entries window t as (partition by chart_id, level, tile_col, tile_row)
),
last_level as (
    select chart_id, min(level) as last from (select chart_id, level from placed where place = 1 group by chart_id, level having count(*) <= 4) group by chart_id
)
select e.chart_id, e.level, e.tile_col, e.tile_row, e.n_cells::bigint as n_cells, e.slot, e.fill, e.n as n_leading
from placed e join last_level l on e.chart_id = l.chart_id and e.level <= l.last where e.place = 1
"""

_BUSINESS_COLUMNS = {
    "customer": "c_custkey c_name c_nationkey c_acctbal c_mktsegment",
    "supplier": "s_suppkey s_name s_nationkey s_acctbal",
    "part": "p_partkey p_name p_brand p_type p_size p_retailprice",
    "orders": "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
    "lineitem": "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax l_returnflag l_linestatus l_shipdate",
    "events": "event_id ts user_id event_type value props",
}


def _column_profile(table: str, column: str) -> str:
    return f"""
select '{table}' as table_name, '{column}' as column_name, coalesce(sum(n), 0)::bigint as n_rows,
       coalesce(sum(n) filter (where v is null), 0)::bigint as n_null, count(*) as n_values,
       coalesce(sum(n) filter (where place <= 19), 0)::bigint as n_colored, sum(n) filter (where place <= 19) / sum(n) as colored_share
from (
    select v, count(*) as n, row_number() over (order by count(*) desc) as place
    from (select case when {column}::varchar <> '' then {column} end as v from {table}) group by v
)"""


CATEGORY_CANDIDATES_SQL = " union all ".join(_column_profile(t, c) for t, columns in _BUSINESS_COLUMNS.items() for c in columns.split())

# --- streaming results (the final state equals the batch definitions) ------------------------

STREAM_VALUE_COUNTS_SQL = f"""
with {_CLEAN}
select chart_id, value, count(*)::bigint as n_rows, min(id) as first_id from clean group by chart_id, value
"""

STREAM_COLORED_ROWS_SQL = f"""
with {_COLORED}
select chart_id, id, value, slot, color, is_other, label, fill from colored
"""

STREAM_FRESHNESS_SQL = f"""
with {_CLEAN},
landed_stats as (
    select chart_id, count(*) as n_landed, max(batch_id) as last_batch_id, max(loaded_at) as last_loaded_at
    from chart_rows group by chart_id
),
clean_stats as (select chart_id, count(*) as n_clean from clean group by chart_id)
select l.chart_id, l.n_landed::bigint as n_landed, coalesce(c.n_clean, 0)::bigint as n_clean,
       l.last_batch_id, l.last_loaded_at::timestamp as last_loaded_at
from landed_stats l left join clean_stats c on l.chart_id = c.chart_id
"""
