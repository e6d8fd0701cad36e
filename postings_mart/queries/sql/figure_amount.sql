-- The amount of the enclosing query's `figure`, such as '45,000' or '45k'.
CASE WHEN NOT contains(figure, ' ')
     THEN TRY_CAST(translate(figure, ',k', '') AS DOUBLE) * if(contains(figure, 'k'), 1000, 1) END
