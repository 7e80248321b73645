-- uses: gold_category_members
WITH RECURSIVE links AS (
    SELECT wiki, member AS child, category AS parent FROM gold_category_members WHERE is_subcategory
), paths (wiki, category, ancestor, depth) USING KEY (wiki, category, ancestor) AS (
    SELECT wiki, child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.wiki, p.category, l.parent, p.depth + 1
    FROM paths AS p
    JOIN links AS l ON l.wiki = p.wiki AND l.child = p.ancestor
    ANTI JOIN recurring.paths AS known
        ON known.wiki = p.wiki AND known.category = p.category AND known.ancestor = l.parent
)
SELECT * FROM paths
