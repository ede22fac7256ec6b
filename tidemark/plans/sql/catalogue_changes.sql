-- Consecutive versions of repeated catalogue ids and the text fields that changed between them.
WITH repeated AS (
  SELECT indicator_id FROM indicator_catalogue WHERE indicator_id IS NOT NULL
  GROUP BY indicator_id HAVING count(*) > 1
),
versions AS (
  SELECT c.*, CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END AS d
  FROM indicator_catalogue c JOIN repeated USING (indicator_id)
),
paired AS (
  SELECT *, row_number() OVER w AS k,
         lag(d) OVER w AS prev_d,
         lag(date_updated) OVER w AS prev_date_text,
         lag(indicator) OVER w AS prev_indicator,
         lag(indicator_number) OVER w AS prev_indicator_number,
         lag(rationale) OVER w AS prev_rationale,
         lag(specific_rationale) OVER w AS prev_specific_rationale,
         lag(definition) OVER w AS prev_definition,
         lag(data_source) OVER w AS prev_data_source,
         lag(indicator_source) OVER w AS prev_indicator_source,
         lag(definition_of_numerator) OVER w AS prev_definition_of_numerator,
         lag(source_of_numerator) OVER w AS prev_source_of_numerator,
         lag(definition_of_denominator) OVER w AS prev_definition_of_denominator,
         lag(source_of_denominator) OVER w AS prev_source_of_denominator,
         lag(methodology) OVER w AS prev_methodology,
         lag(standard_population_values) OVER w AS prev_standard_population_values,
         lag(frequency) OVER w AS prev_frequency,
         lag(confidence_interval_details) OVER w AS prev_confidence_interval_details,
         lag(disclosure_control) OVER w AS prev_disclosure_control,
         lag(rounding) OVER w AS prev_rounding,
         lag(caveats) OVER w AS prev_caveats,
         lag(notes) OVER w AS prev_notes,
         lag(impact_of_covid_19) OVER w AS prev_impact_of_covid_19,
         lag(copyright) OVER w AS prev_copyright,
         lag(data_re_use) OVER w AS prev_data_re_use,
         lag(links) OVER w AS prev_links,
         lag(indicator_content) OVER w AS prev_indicator_content,
         lag(simple_name) OVER w AS prev_simple_name,
         lag(simple_definition) OVER w AS prev_simple_definition,
         lag(unit) OVER w AS prev_unit,
         lag(value_type) OVER w AS prev_value_type,
         lag(year_type) OVER w AS prev_year_type,
         lag(polarity) OVER w AS prev_polarity
  FROM versions
  WINDOW w AS (PARTITION BY indicator_id ORDER BY d ASC NULLS FIRST, date_updated ASC NULLS FIRST, indicator ASC NULLS FIRST, indicator_number ASC NULLS FIRST, rationale ASC NULLS FIRST, specific_rationale ASC NULLS FIRST, definition ASC NULLS FIRST, data_source ASC NULLS FIRST, indicator_source ASC NULLS FIRST, definition_of_numerator ASC NULLS FIRST, source_of_numerator ASC NULLS FIRST, definition_of_denominator ASC NULLS FIRST, source_of_denominator ASC NULLS FIRST, methodology ASC NULLS FIRST, standard_population_values ASC NULLS FIRST, frequency ASC NULLS FIRST, confidence_interval_details ASC NULLS FIRST, disclosure_control ASC NULLS FIRST, rounding ASC NULLS FIRST, caveats ASC NULLS FIRST, notes ASC NULLS FIRST, impact_of_covid_19 ASC NULLS FIRST, copyright ASC NULLS FIRST, data_re_use ASC NULLS FIRST, links ASC NULLS FIRST, indicator_content ASC NULLS FIRST, simple_name ASC NULLS FIRST, simple_definition ASC NULLS FIRST, unit ASC NULLS FIRST, value_type ASC NULLS FIRST, year_type ASC NULLS FIRST, polarity ASC NULLS FIRST)
),
diffed AS (
  SELECT indicator_id, prev_d AS from_date, d AS to_date, prev_date_text AS from_date_text,
         date_updated AS to_date_text,
         list_filter([
    CASE WHEN indicator IS DISTINCT FROM prev_indicator THEN 'indicator' END,
    CASE WHEN indicator_number IS DISTINCT FROM prev_indicator_number THEN 'indicator_number' END,
    CASE WHEN rationale IS DISTINCT FROM prev_rationale THEN 'rationale' END,
    CASE WHEN specific_rationale IS DISTINCT FROM prev_specific_rationale THEN 'specific_rationale' END,
    CASE WHEN definition IS DISTINCT FROM prev_definition THEN 'definition' END,
    CASE WHEN data_source IS DISTINCT FROM prev_data_source THEN 'data_source' END,
    CASE WHEN indicator_source IS DISTINCT FROM prev_indicator_source THEN 'indicator_source' END,
    CASE WHEN definition_of_numerator IS DISTINCT FROM prev_definition_of_numerator THEN 'definition_of_numerator' END,
    CASE WHEN source_of_numerator IS DISTINCT FROM prev_source_of_numerator THEN 'source_of_numerator' END,
    CASE WHEN definition_of_denominator IS DISTINCT FROM prev_definition_of_denominator THEN 'definition_of_denominator' END,
    CASE WHEN source_of_denominator IS DISTINCT FROM prev_source_of_denominator THEN 'source_of_denominator' END,
    CASE WHEN methodology IS DISTINCT FROM prev_methodology THEN 'methodology' END,
    CASE WHEN standard_population_values IS DISTINCT FROM prev_standard_population_values THEN 'standard_population_values' END,
    CASE WHEN frequency IS DISTINCT FROM prev_frequency THEN 'frequency' END,
    CASE WHEN confidence_interval_details IS DISTINCT FROM prev_confidence_interval_details THEN 'confidence_interval_details' END,
    CASE WHEN disclosure_control IS DISTINCT FROM prev_disclosure_control THEN 'disclosure_control' END,
    CASE WHEN rounding IS DISTINCT FROM prev_rounding THEN 'rounding' END,
    CASE WHEN caveats IS DISTINCT FROM prev_caveats THEN 'caveats' END,
    CASE WHEN notes IS DISTINCT FROM prev_notes THEN 'notes' END,
    CASE WHEN impact_of_covid_19 IS DISTINCT FROM prev_impact_of_covid_19 THEN 'impact_of_covid_19' END,
    CASE WHEN copyright IS DISTINCT FROM prev_copyright THEN 'copyright' END,
    CASE WHEN data_re_use IS DISTINCT FROM prev_data_re_use THEN 'data_re_use' END,
    CASE WHEN links IS DISTINCT FROM prev_links THEN 'links' END,
    CASE WHEN indicator_content IS DISTINCT FROM prev_indicator_content THEN 'indicator_content' END,
    CASE WHEN simple_name IS DISTINCT FROM prev_simple_name THEN 'simple_name' END,
    CASE WHEN simple_definition IS DISTINCT FROM prev_simple_definition THEN 'simple_definition' END,
    CASE WHEN unit IS DISTINCT FROM prev_unit THEN 'unit' END,
    CASE WHEN value_type IS DISTINCT FROM prev_value_type THEN 'value_type' END,
    CASE WHEN year_type IS DISTINCT FROM prev_year_type THEN 'year_type' END,
    CASE WHEN polarity IS DISTINCT FROM prev_polarity THEN 'polarity' END
  ], lambda x: x IS NOT NULL) AS changed_fields
  FROM paired WHERE k > 1
)
SELECT *, len(changed_fields) AS n_changed FROM diffed
