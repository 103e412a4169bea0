-- Cost centres that meet their contract.
SELECT * FROM fin_centre
WHERE centre_cout_id >= 1 AND code SIMILAR TO 'CC[0-9]{3}' AND libelle <> '' AND responsable IS NOT NULL
