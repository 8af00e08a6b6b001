SELECT *, CASE WHEN date_text LIKE '____-__-__' THEN try_strptime(date_text, '%Y-%m-%d')
               WHEN date_text LIKE '__-__-____' THEN try_strptime(date_text, '%d-%m-%Y')
               WHEN date_text LIKE '__/__/____' THEN try_strptime(date_text, '%m/%d/%Y') END::DATE AS day_date
FROM daily_demand
