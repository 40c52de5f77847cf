SELECT p.*, a.patient_id = b.patient_id AS same_patient
FROM sample_pairs p
LEFT JOIN tumor_samples a ON a.sample_id = sample_a
LEFT JOIN tumor_samples b ON b.sample_id = sample_b
WHERE similarity >= 0.5
