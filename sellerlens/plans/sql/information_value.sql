WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id),
l AS (SELECT 'rule_1' AS rule, rule_1 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_2' AS rule, rule_2 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_3' AS rule, rule_3 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_4' AS rule, rule_4 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_5' AS rule, rule_5 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_6' AS rule, rule_6 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_7' AS rule, rule_7 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_8' AS rule, rule_8 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_9' AS rule, rule_9 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_10' AS rule, rule_10 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_11' AS rule, rule_11 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_12' AS rule, rule_12 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_13' AS rule, rule_13 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_14' AS rule, rule_14 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_15' AS rule, rule_15 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_16' AS rule, rule_16 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_17' AS rule, rule_17 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_18' AS rule, rule_18 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_19' AS rule, rule_19 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_20' AS rule, rule_20 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_21' AS rule, rule_21 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_22' AS rule, rule_22 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_23' AS rule, rule_23 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_24' AS rule, rule_24 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_25' AS rule, rule_25 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_26' AS rule, rule_26 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_27' AS rule, rule_27 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_28' AS rule, rule_28 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_29' AS rule, rule_29 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_30' AS rule, rule_30 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_31' AS rule, rule_31 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_32' AS rule, rule_32 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_33' AS rule, rule_33 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_34' AS rule, rule_34 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_35' AS rule, rule_35 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_36' AS rule, rule_36 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_37' AS rule, rule_37 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_38' AS rule, rule_38 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_39' AS rule, rule_39 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_40' AS rule, rule_40 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_41' AS rule, rule_41 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_42' AS rule, rule_42 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_43' AS rule, rule_43 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_44' AS rule, rule_44 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_45' AS rule, rule_45 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_46' AS rule, rule_46 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_47' AS rule, rule_47 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_48' AS rule, rule_48 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_49' AS rule, rule_49 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_50' AS rule, rule_50 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_51' AS rule, rule_51 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_52' AS rule, rule_52 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_53' AS rule, rule_53 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_54' AS rule, rule_54 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_55' AS rule, rule_55 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_56' AS rule, rule_56 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_57' AS rule, rule_57 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_58' AS rule, rule_58 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_59' AS rule, rule_59 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_60' AS rule, rule_60 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_61' AS rule, rule_61 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_62' AS rule, rule_62 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_63' AS rule, rule_63 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_64' AS rule, rule_64 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_65' AS rule, rule_65 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_66' AS rule, rule_66 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_67' AS rule, rule_67 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_68' AS rule, rule_68 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_69' AS rule, rule_69 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_70' AS rule, rule_70 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_71' AS rule, rule_71 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_72' AS rule, rule_72 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_73' AS rule, rule_73 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_74' AS rule, rule_74 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_75' AS rule, rule_75 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_76' AS rule, rule_76 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_77' AS rule, rule_77 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_78' AS rule, rule_78 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_79' AS rule, rule_79 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_80' AS rule, rule_80 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_81' AS rule, rule_81 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_82' AS rule, rule_82 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_83' AS rule, rule_83 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_84' AS rule, rule_84 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_85' AS rule, rule_85 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_86' AS rule, rule_86 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_87' AS rule, rule_87 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_88' AS rule, rule_88 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_89' AS rule, rule_89 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_90' AS rule, rule_90 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_91' AS rule, rule_91 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_92' AS rule, rule_92 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_93' AS rule, rule_93 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_94' AS rule, rule_94 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_95' AS rule, rule_95 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_96' AS rule, rule_96 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_97' AS rule, rule_97 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_98' AS rule, rule_98 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_99' AS rule, rule_99 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_100' AS rule, rule_100 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_101' AS rule, rule_101 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_102' AS rule, rule_102 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_103' AS rule, rule_103 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_104' AS rule, rule_104 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_105' AS rule, rule_105 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_106' AS rule, rule_106 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_107' AS rule, rule_107 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_108' AS rule, rule_108 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_109' AS rule, rule_109 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_110' AS rule, rule_110 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_111' AS rule, rule_111 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_112' AS rule, rule_112 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_113' AS rule, rule_113 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_114' AS rule, rule_114 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_115' AS rule, rule_115 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_116' AS rule, rule_116 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_117' AS rule, rule_117 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_118' AS rule, rule_118 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_119' AS rule, rule_119 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_120' AS rule, rule_120 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_121' AS rule, rule_121 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_122' AS rule, rule_122 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_123' AS rule, rule_123 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_124' AS rule, rule_124 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_125' AS rule, rule_125 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_126' AS rule, rule_126 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_127' AS rule, rule_127 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_128' AS rule, rule_128 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_129' AS rule, rule_129 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_130' AS rule, rule_130 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_131' AS rule, rule_131 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_132' AS rule, rule_132 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_133' AS rule, rule_133 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_134' AS rule, rule_134 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_135' AS rule, rule_135 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_136' AS rule, rule_136 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_137' AS rule, rule_137 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_138' AS rule, rule_138 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_139' AS rule, rule_139 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_140' AS rule, rule_140 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_141' AS rule, rule_141 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_142' AS rule, rule_142 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_143' AS rule, rule_143 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_144' AS rule, rule_144 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_145' AS rule, rule_145 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_146' AS rule, rule_146 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_147' AS rule, rule_147 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_148' AS rule, rule_148 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_149' AS rule, rule_149 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_150' AS rule, rule_150 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_151' AS rule, rule_151 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_152' AS rule, rule_152 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_153' AS rule, rule_153 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_154' AS rule, rule_154 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_155' AS rule, rule_155 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_156' AS rule, rule_156 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_157' AS rule, rule_157 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_158' AS rule, rule_158 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_159' AS rule, rule_159 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_160' AS rule, rule_160 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_161' AS rule, rule_161 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_162' AS rule, rule_162 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_163' AS rule, rule_163 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_164' AS rule, rule_164 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_165' AS rule, rule_165 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_166' AS rule, rule_166 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_167' AS rule, rule_167 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_168' AS rule, rule_168 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_169' AS rule, rule_169 AS value, dpd_20_75 AS y FROM b
      UNION ALL SELECT 'rule_170' AS rule, rule_170 AS value, dpd_20_75 AS y FROM b),
pv AS (SELECT rule, value, count(y) AS total, count(*) FILTER (WHERE y = 0) AS good, count(*) FILTER (WHERE y = 1) AS bad
       FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT rule, sum(good) AS g, sum(bad) AS bd FROM pv GROUP BY 1),
w AS (SELECT pv.rule, CAST(pv.value AS INTEGER) AS value, pv.total, pv.good, pv.bad,
        CASE WHEN t.g > 0 AND t.bd > 0 THEN (CASE WHEN pv.good = 0 THEN 0.000001 ELSE pv.good / t.g END) END AS good_dist,
        CASE WHEN t.g > 0 AND t.bd > 0 THEN (CASE WHEN pv.bad = 0 THEN 0.000001 ELSE pv.bad / t.bd END) END AS bad_dist
      FROM pv JOIN t USING (rule)),
woe AS (SELECT *, ln(good_dist / bad_dist) AS woe, (good_dist - bad_dist) * ln(good_dist / bad_dist) AS iv_part FROM w),
iv AS (SELECT rule, CASE WHEN count(iv_part) > 0 THEN sum(iv_part) END AS iv FROM woe GROUP BY 1)
SELECT rule, iv, coalesce(iv > 0.2, false) AS strong,
  CAST(row_number() OVER (ORDER BY round(iv, 12) DESC NULLS LAST, CAST(substr(rule, 6) AS INTEGER)) AS INTEGER) AS rank
FROM iv
