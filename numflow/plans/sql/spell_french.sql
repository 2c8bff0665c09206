-- French spelling of every raw number (regional 70/80/90), NULL outside 0-9999.
WITH spelling_words AS (
  SELECT ['zéro', 'un', 'deux', 'trois', 'quatre', 'cinq', 'six', 'sept', 'huit', 'neuf',
          'dix', 'onze', 'douze', 'treize', 'quatorze', 'quinze', 'seize'] AS small,
         ['dix', 'vingt', 'trente', 'quarante', 'cinquante', 'soixante'] AS tens
), below70 AS (
  SELECT n, CASE WHEN n <= 16 THEN small[n + 1]
                 WHEN n % 10 = 0 THEN tens[n // 10]
                 WHEN n % 10 = 1 THEN tens[n // 10] || '-et-un'
                 ELSE tens[n // 10] || '-' || small[n % 10 + 1] END AS w
  FROM range(70) t(n), spelling_words
), below100 AS (
  SELECT n, w FROM below70
  UNION ALL
  SELECT t.n, CASE WHEN t.n = 70 THEN 'septante'
                   WHEN t.n = 71 THEN 'soixante-et-onze'
                   WHEN t.n = 80 THEN 'huitante'
                   WHEN t.n = 90 THEN 'nonante'
                   WHEN t.n < 80 THEN 'soixante-' || b.w
                   ELSE 'quatre-vingt-' || b.w END
  FROM range(70, 100) t(n) JOIN below70 b ON b.n = CASE WHEN t.n < 80 THEN t.n - 60 ELSE t.n - 80 END
), spelled AS (
  SELECT r.n,
         CASE WHEN r.n = 0 THEN 'zéro' ELSE concat_ws('-',
           CASE WHEN r.n // 1000 = 1 THEN 'mille' WHEN r.n // 1000 > 1 THEN th.w || '-mille' END,
           CASE WHEN r.n // 100 % 10 = 1 THEN 'cent'
                WHEN r.n // 100 % 10 > 1 THEN hu.w || '-cent' || CASE WHEN r.n % 100 = 0 THEN 's' ELSE '' END END,
           CASE WHEN r.n % 100 > 0 THEN ta.w END) END AS w
  FROM range(10000) r(n)
  JOIN below100 th ON th.n = r.n // 1000
  JOIN below100 hu ON hu.n = r.n // 100 % 10
  JOIN below100 ta ON ta.n = r.n % 100
)
SELECT r.number, s.w AS number_to_french
FROM raw_numbers r LEFT JOIN spelled s ON s.n = r.number
