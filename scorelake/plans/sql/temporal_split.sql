WITH {common}
SELECT tiers_client, periode_trt, label,
  CASE WHEN periode_trt IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025') THEN 'train'
       WHEN periode_trt = '112025' THEN 'validation' WHEN periode_trt = '122025' THEN 'test' ELSE 'score' END AS split
FROM spine WHERE periode_trt IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025','112025','122025','012026')
