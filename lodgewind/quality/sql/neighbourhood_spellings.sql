SELECT market_id, neighbourhood_cleansed, count(*) AS facts,
    first_value(neighbourhood_cleansed) OVER by_use AS usual_spelling,
    first_value(count(*)) OVER by_use AS usual_facts
FROM facts
GROUP BY market_id, neighbourhood_cleansed
WINDOW by_use AS (
    PARTITION BY market_id, lower(trim(neighbourhood_cleansed, ' '))
    ORDER BY count(*) DESC, neighbourhood_cleansed
)
QUALIFY neighbourhood_cleansed != usual_spelling
